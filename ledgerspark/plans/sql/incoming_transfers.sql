WITH {ledger}
SELECT destination_customer AS customer_id, CAST(COUNT(*) AS BIGINT) AS transfers,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS senders,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS amount_received
FROM ledger
WHERE transaction_type = 'Transfer'
  AND destination_customer IN (SELECT customer_id FROM bank_customers)
  AND (customer_id IS NULL OR customer_id <> destination_customer)
GROUP BY destination_customer
