WITH asked AS (
  SELECT claim_id, COUNT(*) AS requests FROM claim_requests GROUP BY claim_id
)
SELECT a.claim_id,
       CASE WHEN (SELECT COUNT(*) FROM claims c WHERE c.claim_id = a.claim_id) = 0
            THEN 'unknown claim' ELSE 'several matching rows' END AS reason,
       '45000' AS sqlstate, 'Error processing claim' AS message, CAST(a.requests AS BIGINT) AS requests
FROM asked a
WHERE (SELECT COUNT(*) FROM claims c WHERE c.claim_id = a.claim_id) <> 1
