SELECT 'bank_customers' AS table_name, 'full_name' AS column_name, customer_id AS row_key, CAST(length(full_name) AS BIGINT) AS length FROM bank_customers WHERE length(full_name) > 100
UNION ALL
SELECT 'bank_customers' AS table_name, 'account_type' AS column_name, customer_id AS row_key, CAST(length(account_type) AS BIGINT) AS length FROM bank_customers WHERE length(account_type) > 20
UNION ALL
SELECT 'ledger_entries' AS table_name, 'transaction_type' AS column_name, transaction_id AS row_key, CAST(length(transaction_type) AS BIGINT) AS length FROM ledger_entries WHERE length(transaction_type) > 20
UNION ALL
SELECT 'policies' AS table_name, 'policy_status' AS column_name, policy_id AS row_key, CAST(length(policy_status) AS BIGINT) AS length FROM policies WHERE length(policy_status) > 50
UNION ALL
SELECT 'claims' AS table_name, 'status' AS column_name, claim_id AS row_key, CAST(length(status) AS BIGINT) AS length FROM claims WHERE length(status) > 20
UNION ALL
SELECT 'suspicious_activity' AS table_name, 'description' AS column_name, activity_id AS row_key, CAST(length(description) AS BIGINT) AS length FROM suspicious_activity WHERE length(description) > 255
UNION ALL
SELECT 'suspicious_transactions' AS table_name, 'reason' AS column_name, suspicious_id AS row_key, CAST(length(reason) AS BIGINT) AS length FROM suspicious_transactions WHERE length(reason) > 255
UNION ALL
SELECT 'ledger_entries', 'amount', transaction_id, CAST(NULL AS BIGINT) FROM ledger_entries WHERE abs(amount) > 9999999999.99
UNION ALL
SELECT 'evaluates', 'score', evaluator_id, CAST(NULL AS BIGINT) FROM evaluates WHERE score < -999 OR score > 999
