SELECT transaction_id, CAST(COUNT(*) AS BIGINT) AS deliveries,
       CAST(COUNT(DISTINCT (transaction_id, customer_id, transaction_type, amount, transaction_date,
                            location, destination_customer, recorded_at)) AS BIGINT) AS versions,
       MIN(recorded_at) AS first_recorded_at, MAX(recorded_at) AS last_recorded_at,
       COUNT(DISTINCT amount) + MAX(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) > 1 AS amount_changed
FROM ledger_entries GROUP BY transaction_id
HAVING COUNT(DISTINCT (transaction_id, customer_id, transaction_type, amount, transaction_date,
                       location, destination_customer, recorded_at)) > 1
