-- Decisions of one adjudication run (the batch and its rules), shared by the claim oracles.
batch AS (
  SELECT c.* FROM claims c
  WHERE c.claim_id IN (SELECT claim_id FROM claim_requests WHERE claim_id IS NOT NULL)
    AND (SELECT COUNT(*) FROM claims c2 WHERE c2.claim_id = c.claim_id) = 1
),
decisions AS (
  SELECT b.claim_id, b.customer_id, b.policy_id, b.claim_amount, p.insured_amount, p.policy_status,
         p.policy_id IS NOT NULL AS policy_found,
         CAST(CASE WHEN b.customer_id IS NULL THEN 0 ELSE
           (SELECT COUNT(*) FROM claims c3 WHERE c3.customer_id = b.customer_id
              AND c3.claim_date >= DATE '2023-06-30') END AS BIGINT) AS claim_count,
         CASE WHEN (p.policy_status IS NOT NULL AND lower(p.policy_status) <> 'active')
                   OR b.claim_amount > p.insured_amount THEN 'Rejected' ELSE 'Approved' END AS status,
         (p.policy_status IS NOT NULL AND lower(p.policy_status) <> 'active') IS TRUE AS inactive,
         (b.claim_amount > p.insured_amount) IS TRUE AS over_limit,
         TIMESTAMP '2024-06-30 12:00:00' AS resolution_date
  FROM batch b LEFT JOIN policies p ON p.policy_id = b.policy_id
),
flagged AS (
  SELECT *, COALESCE(claim_count > 3 OR claim_amount > 0.8 * insured_amount, FALSE) AS fraud_flag
  FROM decisions
)
