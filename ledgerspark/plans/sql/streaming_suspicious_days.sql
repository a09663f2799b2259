WITH {ledger},
running AS (
  SELECT customer_id, day, recorded_at,
         COALESCE(SUM(CASE WHEN transaction_type = 'Deposit' THEN amount END) OVER w, 0) AS dep,
         COALESCE(SUM(CASE WHEN transaction_type = 'Withdrawal' THEN amount END) OVER w, 0) AS wd
  FROM ledger WHERE customer_id IS NOT NULL AND day IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id, day ORDER BY recorded_at, transaction_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
totals AS (
  SELECT customer_id, day,
         COALESCE(SUM(CASE WHEN transaction_type = 'Deposit' THEN amount END), 0) AS d,
         COALESCE(SUM(CASE WHEN transaction_type = 'Withdrawal' THEN amount END), 0) AS w
  FROM ledger WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY customer_id, day
)
SELECT t.customer_id, t.day, CAST(t.d AS DECIMAL(38,2)) AS daily_deposits,
       CAST(t.w AS DECIMAL(38,2)) AS daily_withdrawals, MIN(r.recorded_at) AS first_alert_at
FROM totals t JOIN running r ON r.customer_id = t.customer_id AND r.day = t.day
WHERE t.d > 5000 AND t.w > 5000 AND r.dep > 5000 AND r.wd > 5000
GROUP BY t.customer_id, t.day, t.d, t.w
