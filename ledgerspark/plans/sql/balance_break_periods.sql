WITH {ledger},
stored AS (
  SELECT * FROM daily_balance WHERE customer_id IS NOT NULL AND balance IS NOT NULL AND balance_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, balance_date ORDER BY record_id DESC) = 1
),
days AS (
  SELECT s.customer_id, s.balance_date AS day, any_value(s.balance) - coalesce(sum(l.signed), 0) AS difference,
  FROM stored s LEFT JOIN ledger l ON l.customer_id = s.customer_id AND l.day <= s.balance_date GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY day) AS place,
         row_number() OVER (PARTITION BY customer_id, difference ORDER BY day) AS same FROM days
),
runs AS (
  SELECT customer_id, difference, min(day) AS first_day, max(day) AS last_day, count(*) AS stored_days, min(place) AS low, max(place) AS high
  FROM numbered GROUP BY customer_id, difference, place - same
)
SELECT r.customer_id, first_day, last_day, stored_days, r.difference, r.difference - coalesce(b.difference, 0),
       coalesce(a.difference = 0, FALSE)
FROM runs r LEFT JOIN numbered b ON b.customer_id = r.customer_id AND b.place = r.low - 1
LEFT JOIN numbered a ON a.customer_id = r.customer_id AND a.place = r.high + 1
WHERE r.difference <> 0
