WITH {decisions}
SELECT CASE WHEN inactive THEN 'inactive policy' WHEN over_limit THEN 'over insured amount' ELSE 'approved' END AS reason,
       CAST(COUNT(*) AS BIGINT) AS claims,
       CAST(SUM(claim_amount) AS DECIMAL(38,2)) AS claimed_total,
       CAST(COUNT(*) FILTER (WHERE fraud_flag) AS BIGINT) AS flagged,
       CAST(COUNT(*) FILTER (WHERE NOT policy_found) AS BIGINT) AS without_policy
FROM flagged GROUP BY 1
