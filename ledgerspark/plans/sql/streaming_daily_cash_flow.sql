WITH {ledger}
SELECT customer_id, day,
       CAST(COALESCE(SUM(amount) FILTER (WHERE transaction_type = 'Deposit'), 0) AS DECIMAL(38,2)) AS deposits,
       CAST(COALESCE(SUM(amount) FILTER (WHERE transaction_type = 'Withdrawal'), 0) AS DECIMAL(38,2)) AS withdrawals,
       CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(COUNT(*) FILTER (WHERE recorded_at > transaction_date + INTERVAL 24 HOUR) AS BIGINT) AS late_rows
FROM ledger WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY customer_id, day
