WITH {decisions}
SELECT claim_id, 'resolved' AS action, status, CAST(NULL AS DECIMAL(10,2)) AS amount, resolution_date AS action_ts FROM flagged
UNION ALL
SELECT claim_id, 'paid', status, claim_amount, resolution_date FROM flagged WHERE status = 'Approved'
UNION ALL
SELECT claim_id, 'flagged', status, NULL, resolution_date FROM flagged WHERE fraud_flag
