WITH {ledger},
days AS (
  SELECT customer_id, day, SUM(COALESCE(signed, 0)) AS day_net FROM ledger
  WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY customer_id, day
),
closing AS (
  SELECT d.*, (SELECT SUM(e.day_net) FROM days e WHERE e.customer_id = d.customer_id AND e.day <= d.day) AS closing_balance,
         (SELECT SUM(e.day_net) FROM days e WHERE e.customer_id = d.customer_id
            AND e.day <= (SELECT MAX(f.day) FROM days f WHERE f.customer_id = d.customer_id AND f.day < d.day)) AS previous_balance
  FROM days d
)
SELECT customer_id, day, CAST(day_net AS DECIMAL(38,2)) AS day_net,
       CAST(closing_balance AS DECIMAL(38,2)) AS closing_balance,
       CAST(previous_balance AS DECIMAL(38,2)) AS previous_balance,
       CAST(closing_balance - previous_balance AS DECIMAL(38,2)) AS change,
       COALESCE(abs(closing_balance - previous_balance) > 5000, FALSE) AS swing
FROM closing
