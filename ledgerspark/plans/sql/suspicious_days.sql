WITH {ledger}
SELECT customer_id, day,
       CAST(COALESCE(SUM(CASE WHEN transaction_type = 'Deposit' THEN amount END), 0) AS DECIMAL(38,2)) AS daily_deposits,
       CAST(COALESCE(SUM(CASE WHEN transaction_type = 'Withdrawal' THEN amount END), 0) AS DECIMAL(38,2)) AS daily_withdrawals,
       CAST(COUNT(*) AS BIGINT) AS transactions
FROM ledger
WHERE customer_id IS NOT NULL AND day IS NOT NULL
GROUP BY customer_id, day
HAVING COALESCE(SUM(CASE WHEN transaction_type = 'Deposit' THEN amount END), 0) > 5000
   AND COALESCE(SUM(CASE WHEN transaction_type = 'Withdrawal' THEN amount END), 0) > 5000
