WITH {ledger},
totals AS (
  SELECT customer_id, SUM(CASE WHEN transaction_type = 'Deposit' THEN amount ELSE 0 END) AS total
  FROM ledger WHERE customer_id IS NOT NULL AND day >= DATE '2023-06-30' GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, customer_id) AS INTEGER) AS rank, customer_id,
       CAST(total AS DECIMAL(38,2)) AS total_deposits
FROM totals WHERE total IS NOT NULL ORDER BY total DESC, customer_id LIMIT 10
