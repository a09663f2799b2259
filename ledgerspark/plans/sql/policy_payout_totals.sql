SELECT pm.policy_id, CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(SUM(pm.amount_payment) AS DECIMAL(38,2)) AS paid_total,
       MIN(p.insured_amount) AS insured_amount,
       COALESCE(SUM(pm.amount_payment) > MIN(p.insured_amount), FALSE) AS over_insured
FROM payments pm LEFT JOIN policies p ON p.policy_id = pm.policy_id
WHERE pm.policy_id IS NOT NULL
GROUP BY pm.policy_id
