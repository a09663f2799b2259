SELECT r.request_id, r.claim_id, c.customer_id, c.policy_id, c.claim_amount,
       CAST(CASE WHEN c.customer_id IS NULL THEN 0 ELSE
         (SELECT COUNT(*) FROM claims c3 WHERE c3.customer_id = c.customer_id) END AS BIGINT) AS claim_count,
       COALESCE((SELECT COUNT(*) FROM claims c3 WHERE c3.customer_id = c.customer_id) > 3, FALSE) AS fraud_flag,
       'Processed' AS status, TIMESTAMP '2024-06-30 12:00:00' AS resolution_date
FROM claim_requests r LEFT JOIN claims c ON c.claim_id = r.claim_id
WHERE r.claim_id IS NOT NULL
  AND (SELECT COUNT(*) FROM claims c2 WHERE c2.claim_id = r.claim_id) <= 1
