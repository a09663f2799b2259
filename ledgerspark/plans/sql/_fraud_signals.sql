-- Per-customer statistics shared by the fraud report oracles; {start} is the
-- first day of the statistics period.
stats AS (
  SELECT customer_id,
         COUNT(CASE WHEN transaction_type = 'Deposit' AND {in_period} THEN amount END) AS dn,
         SUM(CASE WHEN transaction_type = 'Deposit' AND {in_period} THEN amount END) AS ds,
         quantile_disc(CASE WHEN transaction_type = 'Deposit' AND {in_period} THEN amount END, 0.5)
           - quantile_disc(CASE WHEN transaction_type = 'Deposit' AND {in_period} THEN -amount END, 0.5) AS d2med,
         COUNT(CASE WHEN transaction_type = 'Withdrawal' AND {in_period} THEN amount END) AS wn,
         SUM(CASE WHEN transaction_type = 'Withdrawal' AND {in_period} THEN amount END) AS ws,
         quantile_disc(CASE WHEN transaction_type = 'Withdrawal' AND {in_period} THEN amount END, 0.5)
           - quantile_disc(CASE WHEN transaction_type = 'Withdrawal' AND {in_period} THEN -amount END, 0.5) AS w2med,
         SUM(CASE WHEN day IS NOT NULL THEN signed END) AS dated_balance,
         SUM(signed) AS lifetime_balance,
         COUNT(*) FILTER (WHERE transaction_type = 'Transfer' AND destination_customer = customer_id) AS self_transfers,
         COUNT(*) FILTER (WHERE day IS NOT NULL AND location IS NOT NULL AND EXISTS (
             SELECT 1 FROM ledger o WHERE o.customer_id = l.customer_id AND o.day = l.day
               AND o.transaction_type = 'Withdrawal' AND o.location IS NOT NULL
               AND o.location <> l.location)) AS cross_country,
         COUNT(*) FILTER (WHERE day IS NOT NULL AND amount IS NOT NULL AND EXISTS (
             SELECT 1 FROM ledger o WHERE o.customer_id = l.customer_id AND o.day = l.day
               AND o.amount = l.amount AND o.transaction_id <> l.transaction_id)) AS duplicates
  FROM ledger l WHERE customer_id IS NOT NULL GROUP BY customer_id
)
