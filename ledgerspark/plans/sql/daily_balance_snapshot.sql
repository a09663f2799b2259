WITH {ledger},
days AS (
  SELECT customer_id, day, SUM(COALESCE(signed, 0)) AS net FROM ledger
  WHERE customer_id IN (SELECT customer_id FROM bank_customers) AND day IS NOT NULL
  GROUP BY customer_id, day
)
SELECT customer_id, day AS balance_date,
       CAST(SUM(net) OVER (PARTITION BY customer_id ORDER BY day) AS DECIMAL(38,2)) AS balance
FROM days
