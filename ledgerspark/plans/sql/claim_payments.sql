WITH {decisions}
SELECT claim_id, customer_id, policy_id, resolution_date AS payment_date, claim_amount AS amount_payment
FROM flagged WHERE status = 'Approved'
