WITH {ledger}
SELECT CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(COALESCE(SUM(amount) FILTER (WHERE transaction_type = 'Deposit'), 0) AS DECIMAL(38,2)) AS deposits,
       CAST(COALESCE(SUM(amount) FILTER (WHERE transaction_type = 'Withdrawal'), 0) AS DECIMAL(38,2)) AS withdrawals,
       CAST(COALESCE(SUM(amount) FILTER (WHERE transaction_type IS NULL OR transaction_type NOT IN ('Deposit', 'Withdrawal')), 0) AS DECIMAL(38,2)) AS other_debits,
       CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM ledger WHERE day IS NOT NULL GROUP BY 1
