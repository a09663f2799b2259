WITH {ledger},
rows AS (SELECT * FROM ledger WHERE customer_id IS NOT NULL),
raised AS (
  SELECT r.customer_id, 'cross' AS signal, greatest(r.recorded_at, min(o.recorded_at)) AS moment
  FROM rows r JOIN rows o ON o.customer_id = r.customer_id AND o.day = r.day AND o.location <> r.location
                         AND o.transaction_type = 'Withdrawal'
  GROUP BY r.transaction_id, r.customer_id, r.recorded_at
  UNION ALL
  SELECT r.customer_id, 'duplicate', greatest(r.recorded_at, min(o.recorded_at))
  FROM rows r JOIN rows o ON o.customer_id = r.customer_id AND o.day = r.day AND o.amount = r.amount
                         AND o.transaction_id <> r.transaction_id
  GROUP BY r.transaction_id, r.customer_id, r.recorded_at
  UNION ALL
  SELECT customer_id, 'self', recorded_at FROM rows WHERE transaction_type = 'Transfer' AND destination_customer = customer_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id, signal ORDER BY moment) AS nth FROM raised)
SELECT customer_id, count(*) FILTER (WHERE signal = 'cross'), count(*) FILTER (WHERE signal = 'duplicate'),
       count(*) FILTER (WHERE signal = 'self'),
       min(moment) FILTER (WHERE (signal = 'cross' AND nth = 2) OR (signal = 'duplicate' AND nth = 3) OR (signal = 'self')) AS since
FROM ranked GROUP BY customer_id HAVING since IS NOT NULL
