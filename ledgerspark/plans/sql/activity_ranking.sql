WITH {ledger},
counts AS (
  SELECT customer_id, COUNT(*) AS transaction_count FROM ledger
  WHERE customer_id IS NOT NULL GROUP BY customer_id
),
kept AS (
  SELECT * FROM counts ORDER BY transaction_count DESC, customer_id LIMIT 100
)
SELECT CAST(1 + (SELECT COUNT(*) FROM kept k2 WHERE k2.transaction_count > k.transaction_count) AS INTEGER) AS rank,
       customer_id, CAST(transaction_count AS BIGINT) AS transaction_count
FROM kept k
