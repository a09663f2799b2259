WITH {ledger}
SELECT customer_id,
       CAST(SUM(CASE WHEN transaction_type = 'Deposit' THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS total_deposits,
       CAST(SUM(CASE WHEN transaction_type = 'Withdrawal' THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS total_withdrawals,
       CAST(COUNT(*) AS BIGINT) AS transaction_count,
       CAST(SUM(CASE WHEN transaction_type = 'Deposit' THEN amount ELSE 0 END)
          - SUM(CASE WHEN transaction_type = 'Withdrawal' THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS net_difference
FROM ledger
WHERE customer_id IS NOT NULL AND day >= DATE '2023-06-30'
GROUP BY customer_id
