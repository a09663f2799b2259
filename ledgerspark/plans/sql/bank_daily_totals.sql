WITH {ledger}
SELECT day,
       CAST(COALESCE(SUM(amount) FILTER (WHERE transaction_type = 'Deposit'), 0) AS DECIMAL(38,2)) AS deposits,
       CAST(COALESCE(SUM(amount) FILTER (WHERE transaction_type = 'Withdrawal'), 0) AS DECIMAL(38,2)) AS withdrawals,
       CAST(COUNT(*) AS BIGINT) AS transactions, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM ledger WHERE day IS NOT NULL GROUP BY day
