WITH decided AS (
  SELECT c.*, CAST(resolution_date AS DATE) AS decided_on, lower(trim(status)) = 'rejected' AS turned_down
  FROM claims c
  WHERE claim_id IN (SELECT claim_id FROM claims GROUP BY claim_id HAVING count(*) = 1)
    AND resolution_date IS NOT NULL AND lower(trim(status)) IN ('approved', 'processed', 'rejected')
),
judged AS (
  SELECT d.*, p.insured_amount,
         coalesce(lower(p.policy_status) <> 'active', FALSE) OR coalesce(d.claim_amount > p.insured_amount, FALSE) AS reject,
         (SELECT count(*) FROM claims o WHERE o.customer_id = d.customer_id
           AND o.claim_date BETWEEN CAST(d.decided_on - INTERVAL 1 YEAR AS DATE) AND d.decided_on) AS claim_count
  FROM decided d LEFT JOIN policies p USING (policy_id)
)
SELECT claim_id, decided_on, status, CASE WHEN reject THEN 'Rejected' ELSE 'Approved' END, reject = turned_down, claim_count,
       claim_count > 3 OR coalesce(claim_amount > 0.8 * insured_amount, FALSE),
       coalesce((SELECT sum(amount_payment) FROM payments y WHERE y.claim_id = j.claim_id), 0)
FROM judged j
