WITH {ledger},
dated AS (
  SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM ledger
  WHERE customer_id IS NOT NULL AND day IS NOT NULL
),
per AS (
  SELECT customer_id, month, COUNT(*) AS transactions,
         COUNT(*) FILTER (WHERE transaction_type = 'Transfer' AND destination_customer = customer_id) AS self_transfers,
         COUNT(*) FILTER (WHERE location IS NOT NULL AND EXISTS (
             SELECT 1 FROM ledger o WHERE o.customer_id = d.customer_id AND o.day = d.day
               AND o.transaction_type = 'Withdrawal' AND o.location IS NOT NULL AND o.location <> d.location)) AS cross_country,
         COUNT(*) FILTER (WHERE amount IS NOT NULL AND EXISTS (
             SELECT 1 FROM ledger o WHERE o.customer_id = d.customer_id AND o.day = d.day
               AND o.amount = d.amount AND o.transaction_id <> d.transaction_id)) AS duplicates,
         COUNT(CASE WHEN transaction_type = 'Withdrawal' THEN amount END) AS wn,
         SUM(CASE WHEN transaction_type = 'Withdrawal' THEN amount END) AS ws,
         quantile_disc(CASE WHEN transaction_type = 'Withdrawal' THEN amount END, 0.5)
           - quantile_disc(CASE WHEN transaction_type = 'Withdrawal' THEN -amount END, 0.5) AS w2med
  FROM dated d GROUP BY customer_id, month
)
SELECT customer_id, month, CAST(transactions AS BIGINT) AS transactions,
       CAST(cross_country AS BIGINT) AS cross_country_withdrawals,
       CAST(duplicates AS BIGINT) AS duplicate_transactions,
       CAST(self_transfers AS BIGINT) AS self_transfers,
       CAST(ws AS DOUBLE) / NULLIF(wn, 0) AS avg_withdrawal,
       CAST(w2med / 2 AS DOUBLE) AS median_withdrawal,
       CASE WHEN cross_country > 1 OR duplicates > 2 OR self_transfers > 0 THEN 'High Risk'
            WHEN ws > w2med * wn THEN 'Moderate Risk' ELSE 'Low Risk' END AS risk_level
FROM per
