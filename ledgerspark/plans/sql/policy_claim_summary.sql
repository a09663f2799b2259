SELECT p.policy_id, p.insured_amount, p.policy_status,
       CAST(COUNT(c.claim_id) AS BIGINT) AS claims,
       CAST(SUM(c.claim_amount) AS DECIMAL(38,2)) AS claimed_total,
       CAST(COUNT(*) FILTER (WHERE lower(trim(c.status)) = 'pending') AS BIGINT) AS pending,
       CAST(COUNT(*) FILTER (WHERE c.customer_id <> p.customer_id) AS BIGINT) AS other_claimant
FROM policies p LEFT JOIN claims c ON c.policy_id = p.policy_id
GROUP BY p.policy_id, p.insured_amount, p.policy_status
