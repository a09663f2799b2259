WITH {ledger}
SELECT customer_id, CAST(SUM(signed) AS DECIMAL(38,2)) AS balance, CAST(COUNT(*) AS BIGINT) AS transactions,
       MAX(recorded_at) AS last_recorded_at
FROM ledger WHERE customer_id IS NOT NULL GROUP BY customer_id
