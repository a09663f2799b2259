WITH {decisions}
SELECT customer_id, claim_id, 'Possible Fraud' AS fraud_type, resolution_date AS detection_date
FROM flagged WHERE fraud_flag
