WITH {decisions}
SELECT claim_id, customer_id, policy_id, claim_amount, insured_amount, policy_status, policy_found,
       claim_count, fraud_flag, status, resolution_date FROM flagged
