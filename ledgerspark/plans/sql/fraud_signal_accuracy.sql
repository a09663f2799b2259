WITH {ledger},
flags AS (
  SELECT transaction_id,
         EXISTS (SELECT 1 FROM ledger o WHERE o.customer_id = l.customer_id AND o.day = l.day
                 AND o.transaction_type = 'Withdrawal' AND o.location <> l.location) AS cross_country,
         count(*) OVER (PARTITION BY customer_id, day, amount) > 1 AND day IS NOT NULL AND amount IS NOT NULL AS duplicate,
         coalesce(transaction_type = 'Transfer' AND destination_customer = customer_id, FALSE) AS self_transfer,
         transaction_id IN (SELECT transaction_id FROM suspicious_transactions WHERE transaction_id IS NOT NULL) AS noted
  FROM ledger l WHERE customer_id IS NOT NULL
),
signals AS (
  SELECT 'cross_country' AS signal, cross_country AS raised, noted FROM flags
  UNION ALL SELECT 'duplicate', duplicate, noted FROM flags
  UNION ALL SELECT 'self_transfer', self_transfer, noted FROM flags
  UNION ALL SELECT 'any', cross_country OR duplicate OR self_transfer, noted FROM flags
)
SELECT signal, count(*) FILTER (WHERE raised), count(*) FILTER (WHERE noted), count(*) FILTER (WHERE raised AND noted),
       count(*) FILTER (WHERE raised AND noted) / nullif(count(*) FILTER (WHERE raised), 0),
       count(*) FILTER (WHERE raised AND noted) / nullif(count(*) FILTER (WHERE noted), 0)
FROM signals GROUP BY signal
