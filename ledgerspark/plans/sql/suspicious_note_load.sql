SELECT * FROM suspicious_transactions s
WHERE (SELECT COUNT(*) FROM suspicious_transactions d WHERE d.suspicious_id = s.suspicious_id) = 1
  AND (transaction_id IS NULL OR transaction_id IN (SELECT transaction_id FROM ledger_entries))
  AND (reason IS NULL OR length(reason) <= 255)
