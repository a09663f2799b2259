WITH paid AS (
  SELECT claim_id, count(*) AS payment_count, sum(amount_payment) AS total FROM payments GROUP BY claim_id
)
SELECT c.claim_id, c.customer_id, c.policy_id, c.claim_amount, c.resolution_date, coalesce(p.payment_count, 0) AS payment_count,
       coalesce(p.total, 0) AS paid, c.claim_amount - coalesce(p.total, 0) AS outstanding
FROM claims c LEFT JOIN paid p USING (claim_id)
WHERE c.claim_id IN (SELECT claim_id FROM claims GROUP BY claim_id HAVING count(*) = 1)
  AND lower(trim(c.status)) IN ('approved', 'processed') AND coalesce(p.total, 0) < c.claim_amount
