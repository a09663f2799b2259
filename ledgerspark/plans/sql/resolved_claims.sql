WITH {decisions}
SELECT c.claim_id, c.customer_id, c.policy_id, c.claim_amount, c.claim_date,
       CASE WHEN f.claim_id IS NOT NULL THEN f.status ELSE c.status END AS status,
       CASE WHEN f.claim_id IS NOT NULL THEN f.resolution_date ELSE c.resolution_date END AS resolution_date
FROM claims c LEFT JOIN flagged f ON f.claim_id = c.claim_id
