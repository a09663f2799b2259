WITH {ledger}
SELECT l.transaction_id, l.customer_id, l.day, l.transaction_type, l.amount
FROM ledger l
WHERE l.customer_id IS NOT NULL
  AND l.day = (SELECT MAX(m.day) FROM ledger m WHERE m.customer_id = l.customer_id)
