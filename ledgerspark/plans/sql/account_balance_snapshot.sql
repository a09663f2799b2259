WITH {ledger}
SELECT customer_id, CAST(SUM(signed) AS DECIMAL(38,2)) AS balance, MAX(day) AS last_update
FROM ledger WHERE customer_id IN (SELECT customer_id FROM bank_customers) GROUP BY customer_id
