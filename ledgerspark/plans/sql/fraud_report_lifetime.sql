WITH {ledger}, {signals},
flagged AS (
  SELECT customer_id, day FROM ledger
  WHERE customer_id IS NOT NULL AND day IS NOT NULL
  GROUP BY customer_id, day
  HAVING SUM(CASE WHEN transaction_type = 'Deposit' THEN amount END) > 5000
     AND SUM(CASE WHEN transaction_type = 'Withdrawal' THEN amount END) > 5000
),
on_flagged AS (
  SELECT l.customer_id, COUNT(*) AS n FROM ledger l
  JOIN flagged f ON f.customer_id = l.customer_id AND f.day = l.day GROUP BY l.customer_id
)
SELECT c.customer_id, c.full_name, c.account_type, c.country, c.is_vip,
       CAST(s.ds AS DOUBLE) / NULLIF(s.dn, 0) AS avg_deposit,
       CAST(s.d2med / 2 AS DOUBLE) AS median_deposit,
       CAST(s.ws AS DOUBLE) / NULLIF(s.wn, 0) AS avg_withdrawal,
       CAST(s.w2med / 2 AS DOUBLE) AS median_withdrawal,
       CAST(s.lifetime_balance AS DECIMAL(38,2)) AS latest_balance,
       CAST(COALESCE(o.n, 0) AS BIGINT) AS cross_country_withdrawals,
       CAST(COALESCE(s.duplicates, 0) AS BIGINT) AS duplicate_transactions,
       CAST(COALESCE(s.self_transfers, 0) AS BIGINT) AS self_transfers,
       CASE WHEN COALESCE(s.duplicates, 0) > 2 THEN 'High Risk'
            WHEN s.ws > s.w2med * s.wn THEN 'Moderate Risk'
            ELSE 'Low Risk' END AS risk_level
FROM bank_customers c
LEFT JOIN stats s ON s.customer_id = c.customer_id
LEFT JOIN on_flagged o ON o.customer_id = c.customer_id
