WITH {ledger},
totals AS (
  SELECT customer_id,
         SUM(CASE WHEN day >= DATE '2023-06-30' THEN CASE WHEN transaction_type = 'Deposit' THEN amount ELSE 0 END END) AS d,
         SUM(CASE WHEN day >= DATE '2023-06-30' THEN CASE WHEN transaction_type = 'Withdrawal' THEN amount ELSE 0 END END) AS w,
         SUM(signed) AS bal
  FROM ledger WHERE customer_id IS NOT NULL GROUP BY customer_id
),
flagged AS (
  SELECT customer_id, day FROM ledger
  WHERE customer_id IS NOT NULL AND day IS NOT NULL
  GROUP BY customer_id, day
  HAVING SUM(CASE WHEN transaction_type = 'Deposit' THEN amount END) > 5000
     AND SUM(CASE WHEN transaction_type = 'Withdrawal' THEN amount END) > 5000
)
SELECT c.customer_id, c.full_name, c.account_type,
       CAST(t.d AS DECIMAL(38,2)) AS total_deposits,
       CAST(t.w AS DECIMAL(38,2)) AS total_withdrawals,
       CAST(t.d - t.w AS DECIMAL(38,2)) AS net_difference,
       CAST(t.bal AS DECIMAL(38,2)) AS final_balance,
       CASE WHEN t.bal > 50000 THEN 'High Value Customer'
            WHEN t.bal BETWEEN 10000 AND 50000 THEN 'Medium Value Customer'
            ELSE 'Low Value Customer' END AS customer_category,
       CAST((SELECT COUNT(*) FROM flagged f WHERE f.customer_id = c.customer_id) AS BIGINT) AS suspicious_activity_count
FROM bank_customers c LEFT JOIN totals t ON t.customer_id = c.customer_id
