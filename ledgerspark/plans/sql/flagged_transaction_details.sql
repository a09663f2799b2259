WITH {ledger}
SELECT s.suspicious_id, s.transaction_id, l.customer_id, c.full_name, l.transaction_type, l.amount, l.day,
       s.reason, s.flagged_on, CAST(s.flagged_on - l.day AS INTEGER) AS days_to_flag
FROM suspicious_transactions s JOIN ledger l ON l.transaction_id = s.transaction_id
LEFT JOIN bank_customers c ON c.customer_id = l.customer_id
