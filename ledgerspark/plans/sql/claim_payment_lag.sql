WITH single AS (
  SELECT claim_id, MIN(customer_id) AS customer_id, MIN(claim_date) AS claim_date
  FROM claims GROUP BY claim_id HAVING COUNT(*) = 1 AND MIN(claim_date) IS NOT NULL
),
paid AS (
  SELECT claim_id, MIN(payment_date) AS first_payment, COUNT(*) AS payments FROM payments GROUP BY claim_id
)
SELECT p.claim_id, s.customer_id, s.claim_date, p.first_payment, CAST(p.payments AS BIGINT) AS payments,
       CAST(CAST(p.first_payment AS DATE) - s.claim_date AS INTEGER) AS days_to_first_payment,
       CAST(p.first_payment AS DATE) - s.claim_date <= 30 AS paid_within_30_days
FROM paid p JOIN single s ON s.claim_id = p.claim_id
