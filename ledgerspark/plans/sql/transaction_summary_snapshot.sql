WITH {ledger}
SELECT customer_id,
       CAST(SUM(CASE WHEN transaction_type = 'Deposit' THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS total_deposits,
       CAST(SUM(CASE WHEN transaction_type = 'Withdrawal' THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS total_withdrawals,
       DATE '2024-06-30' AS summary_date
FROM ledger
WHERE customer_id IN (SELECT customer_id FROM bank_customers) AND day >= DATE '2023-06-30'
GROUP BY customer_id
