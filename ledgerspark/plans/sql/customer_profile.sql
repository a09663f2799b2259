WITH {ledger}, {signals},
totals AS (SELECT customer_id, SUM(signed) AS bal FROM ledger WHERE customer_id IS NOT NULL GROUP BY customer_id),
flagged AS (
  SELECT customer_id, day FROM ledger WHERE customer_id IS NOT NULL AND day IS NOT NULL
  GROUP BY customer_id, day
  HAVING SUM(CASE WHEN transaction_type = 'Deposit' THEN amount END) > 5000
     AND SUM(CASE WHEN transaction_type = 'Withdrawal' THEN amount END) > 5000
),
filed AS (
  SELECT customer_id, COUNT(*) AS n, SUM(claim_amount) AS total,
         COUNT(*) FILTER (WHERE lower(trim(status)) = 'pending') AS pending
  FROM claims GROUP BY customer_id
)
SELECT c.customer_id, CAST(t.bal AS DECIMAL(38,2)) AS final_balance,
       CASE WHEN t.bal > 50000 THEN 'High Value Customer'
            WHEN t.bal BETWEEN 10000 AND 50000 THEN 'Medium Value Customer'
            ELSE 'Low Value Customer' END AS customer_category,
       CAST((SELECT COUNT(*) FROM flagged f WHERE f.customer_id = c.customer_id) AS BIGINT) AS suspicious_activity_count,
       CASE WHEN s.cross_country > 1 OR s.duplicates > 2 OR s.self_transfers > 0 THEN 'High Risk'
            WHEN s.ws > s.w2med * s.wn THEN 'Moderate Risk'
            ELSE 'Low Risk' END AS risk_level,
       CAST(COALESCE(fl.n, 0) AS BIGINT) AS claim_count, CAST(fl.total AS DECIMAL(38,2)) AS claimed_total,
       CAST(COALESCE(fl.pending, 0) AS BIGINT) AS pending_claims
FROM bank_customers c LEFT JOIN totals t ON t.customer_id = c.customer_id
LEFT JOIN stats s ON s.customer_id = c.customer_id
LEFT JOIN filed fl ON fl.customer_id = c.customer_id
