SELECT 'ledger_entries' AS child_table, 'customer_id' AS child_column, customer_id AS value, CAST(COUNT(*) AS BIGINT) AS row_count FROM ledger_entries x WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_customers y WHERE y.customer_id = x.customer_id) GROUP BY customer_id
UNION ALL
SELECT 'policies' AS child_table, 'customer_id' AS child_column, customer_id AS value, CAST(COUNT(*) AS BIGINT) AS row_count FROM policies x WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_customers y WHERE y.customer_id = x.customer_id) GROUP BY customer_id
UNION ALL
SELECT 'claims' AS child_table, 'customer_id' AS child_column, customer_id AS value, CAST(COUNT(*) AS BIGINT) AS row_count FROM claims x WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_customers y WHERE y.customer_id = x.customer_id) GROUP BY customer_id
UNION ALL
SELECT 'evaluates' AS child_table, 'customer_id' AS child_column, customer_id AS value, CAST(COUNT(*) AS BIGINT) AS row_count FROM evaluates x WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_customers y WHERE y.customer_id = x.customer_id) GROUP BY customer_id
UNION ALL
SELECT 'suspicious_activity' AS child_table, 'customer_id' AS child_column, customer_id AS value, CAST(COUNT(*) AS BIGINT) AS row_count FROM suspicious_activity x WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_customers y WHERE y.customer_id = x.customer_id) GROUP BY customer_id
UNION ALL
SELECT 'claims' AS child_table, 'policy_id' AS child_column, policy_id AS value, CAST(COUNT(*) AS BIGINT) AS row_count FROM claims x WHERE policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM policies y WHERE y.policy_id = x.policy_id) GROUP BY policy_id
UNION ALL
SELECT 'claim_requests' AS child_table, 'claim_id' AS child_column, claim_id AS value, CAST(COUNT(*) AS BIGINT) AS row_count FROM claim_requests x WHERE claim_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM claims y WHERE y.claim_id = x.claim_id) GROUP BY claim_id
UNION ALL
SELECT 'payments' AS child_table, 'claim_id' AS child_column, claim_id AS value, CAST(COUNT(*) AS BIGINT) AS row_count FROM payments x WHERE claim_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM claims y WHERE y.claim_id = x.claim_id) GROUP BY claim_id
UNION ALL
SELECT 'suspicious_transactions' AS child_table, 'transaction_id' AS child_column, transaction_id AS value, CAST(COUNT(*) AS BIGINT) AS row_count FROM suspicious_transactions x WHERE transaction_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ledger_entries y WHERE y.transaction_id = x.transaction_id) GROUP BY transaction_id
