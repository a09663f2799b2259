WITH {ledger}
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS total_transactions,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS total_amount, MAX(day) AS last_updated
FROM ledger WHERE customer_id IN (SELECT customer_id FROM bank_customers) GROUP BY customer_id
