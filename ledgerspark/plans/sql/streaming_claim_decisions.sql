WITH {decisions}
SELECT claim_id, customer_id, policy_id, claim_amount, insured_amount, policy_status, policy_found,
       claim_count, fraud_flag, status,
       (SELECT MIN(r.requested_at) FROM claim_requests r WHERE r.claim_id = f.claim_id) AS resolution_date
FROM flagged f
