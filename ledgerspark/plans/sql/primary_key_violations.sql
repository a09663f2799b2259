SELECT 'bank_customers' AS table_name, customer_id AS key_value, CASE WHEN customer_id IS NULL THEN 'null' ELSE 'repeated' END AS reason, CAST(COUNT(*) AS BIGINT) AS row_count FROM bank_customers GROUP BY customer_id HAVING customer_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'ledger_entries' AS table_name, transaction_id AS key_value, CASE WHEN transaction_id IS NULL THEN 'null' ELSE 'repeated' END AS reason, CAST(COUNT(*) AS BIGINT) AS row_count FROM ledger_entries GROUP BY transaction_id HAVING transaction_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'policies' AS table_name, policy_id AS key_value, CASE WHEN policy_id IS NULL THEN 'null' ELSE 'repeated' END AS reason, CAST(COUNT(*) AS BIGINT) AS row_count FROM policies GROUP BY policy_id HAVING policy_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'claims' AS table_name, claim_id AS key_value, CASE WHEN claim_id IS NULL THEN 'null' ELSE 'repeated' END AS reason, CAST(COUNT(*) AS BIGINT) AS row_count FROM claims GROUP BY claim_id HAVING claim_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'claim_requests' AS table_name, request_id AS key_value, CASE WHEN request_id IS NULL THEN 'null' ELSE 'repeated' END AS reason, CAST(COUNT(*) AS BIGINT) AS row_count FROM claim_requests GROUP BY request_id HAVING request_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'evaluates' AS table_name, evaluator_id AS key_value, CASE WHEN evaluator_id IS NULL THEN 'null' ELSE 'repeated' END AS reason, CAST(COUNT(*) AS BIGINT) AS row_count FROM evaluates GROUP BY evaluator_id HAVING evaluator_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'suspicious_activity' AS table_name, activity_id AS key_value, CASE WHEN activity_id IS NULL THEN 'null' ELSE 'repeated' END AS reason, CAST(COUNT(*) AS BIGINT) AS row_count FROM suspicious_activity GROUP BY activity_id HAVING activity_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'suspicious_transactions' AS table_name, suspicious_id AS key_value, CASE WHEN suspicious_id IS NULL THEN 'null' ELSE 'repeated' END AS reason, CAST(COUNT(*) AS BIGINT) AS row_count FROM suspicious_transactions GROUP BY suspicious_id HAVING suspicious_id IS NULL OR COUNT(*) > 1
