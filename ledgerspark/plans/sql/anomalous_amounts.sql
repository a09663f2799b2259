WITH {ledger},
period AS (
  SELECT * FROM ledger WHERE customer_id IS NOT NULL AND day >= DATE '2023-12-31'
    AND transaction_type IN ('Deposit', 'Withdrawal')
),
medians AS (
  SELECT customer_id, transaction_type, quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median_amount,
         quantile_disc(amount, 0.5) - quantile_disc(-amount, 0.5) AS twice_median
  FROM period GROUP BY customer_id, transaction_type
)
SELECT p.transaction_id, p.customer_id, p.transaction_type, p.amount, m.median_amount
FROM period p JOIN medians m USING (customer_id, transaction_type)
WHERE p.amount > m.twice_median
