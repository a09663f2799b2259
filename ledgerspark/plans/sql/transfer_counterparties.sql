WITH {ledger}
SELECT customer_id, destination_customer, CAST(COUNT(*) AS BIGINT) AS transfers,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS total_amount, MIN(day) AS first_day, MAX(day) AS last_day
FROM ledger
WHERE transaction_type = 'Transfer' AND customer_id IS NOT NULL AND destination_customer IS NOT NULL
  AND customer_id <> destination_customer
GROUP BY customer_id, destination_customer
