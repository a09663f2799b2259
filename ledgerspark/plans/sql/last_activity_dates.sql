WITH {ledger}
SELECT customer_id, MIN(day) AS first_day, MAX(day) AS last_day,
       CAST(COUNT(DISTINCT day) AS BIGINT) AS active_days
FROM ledger WHERE customer_id IS NOT NULL GROUP BY customer_id
