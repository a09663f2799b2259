WITH {ledger},
closes AS (
  SELECT DISTINCT customer_id, CAST(recorded_at AS DATE) AS close_date
  FROM ledger WHERE customer_id IN (SELECT customer_id FROM bank_customers)
),
days AS (
  SELECT c.customer_id, c.close_date, l.day, sum(l.signed) AS total,
         sum(l.amount) FILTER (l.transaction_type = 'Deposit') AS paid_in, sum(l.amount) FILTER (l.transaction_type = 'Withdrawal') AS taken_out
  FROM closes c JOIN ledger l ON l.customer_id = c.customer_id AND CAST(l.recorded_at AS DATE) <= c.close_date
  GROUP BY ALL
),
standings AS (
  SELECT customer_id, close_date, sum(total) AS balance, count(*) FILTER (day IS NOT NULL AND paid_in > 5000 AND taken_out > 5000) AS days,
         CASE WHEN sum(total) > 50000 THEN 'High Value Customer' WHEN sum(total) >= 10000 THEN 'Medium Value Customer'
              ELSE 'Low Value Customer' END AS tier
  FROM days GROUP BY ALL
),
steps AS (
  SELECT *, coalesce(lag(tier) OVER w, 'Low Value Customer') AS tier_before, coalesce(lag(days) OVER w, 0) AS days_before
  FROM standings WINDOW w AS (PARTITION BY customer_id ORDER BY close_date)
)
SELECT close_date, customer_id, balance, tier, tier_before, days, days_before FROM steps WHERE tier <> tier_before OR days <> days_before
