WITH firsts AS (
  SELECT transaction_id, MIN(recorded_at) AS first_at FROM ledger_entries GROUP BY transaction_id
),
earliest AS (
  SELECT DISTINCT e.* FROM ledger_entries e JOIN firsts f
    ON f.transaction_id = e.transaction_id AND f.first_at = e.recorded_at
),
copies AS (
  SELECT e.*, row_number() OVER (PARTITION BY transaction_id, recorded_at, customer_id, transaction_type,
           amount, transaction_date, location, destination_customer ORDER BY transaction_id) AS copy_no
  FROM ledger_entries e
),
classified AS (
  SELECT c.*, copy_no > 1 AS is_repeat,
         EXISTS (SELECT 1 FROM earliest x WHERE x.transaction_id = c.transaction_id
                 AND x.recorded_at = c.recorded_at
                 AND x.customer_id IS NOT DISTINCT FROM c.customer_id
                 AND x.transaction_type IS NOT DISTINCT FROM c.transaction_type
                 AND x.amount IS NOT DISTINCT FROM c.amount
                 AND x.transaction_date IS NOT DISTINCT FROM c.transaction_date
                 AND x.location IS NOT DISTINCT FROM c.location
                 AND x.destination_customer IS NOT DISTINCT FROM c.destination_customer) AS is_earliest
  FROM copies c
)
SELECT CAST(recorded_at AS DATE) AS recorded_day,
       CAST(COUNT(*) AS BIGINT) AS deliveries,
       CAST(COUNT(*) FILTER (WHERE is_earliest AND NOT is_repeat) AS BIGINT) AS new_transactions,
       CAST(COUNT(*) FILTER (WHERE is_repeat) AS BIGINT) AS exact_repeats,
       CAST(COUNT(*) FILTER (WHERE NOT is_earliest AND NOT is_repeat) AS BIGINT) AS corrections,
       CAST(COUNT(*) FILTER (WHERE recorded_at > transaction_date + INTERVAL 24 HOUR) AS BIGINT) AS late_rows,
       CAST(COUNT(*) FILTER (WHERE customer_id IS NOT NULL
            AND customer_id NOT IN (SELECT customer_id FROM bank_customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS unknown_customer,
       CAST(COUNT(*) FILTER (WHERE length(transaction_type) > 20) AS BIGINT) AS type_too_long,
       CAST(COUNT(*) FILTER (WHERE abs(amount) > 9999999999.99) AS BIGINT) AS amount_out_of_range
FROM classified GROUP BY 1
