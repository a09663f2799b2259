WITH customers AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY customer_id ORDER BY bad, full_name, account_type, country, is_vip) > 1
                      AND min(bad) OVER (PARTITION BY customer_id) = 0 THEN 'duplicate key'
                 WHEN bad = 1 THEN 'too long' ELSE 'accepted' END AS outcome
  FROM (SELECT *, CASE WHEN length(full_name) > 100 OR length(account_type) > 20 THEN 1 ELSE 0 END AS bad FROM bank_customers)
),
good_customers AS (SELECT customer_id FROM customers WHERE outcome = 'accepted'),
checked AS (
  SELECT e.*, CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM good_customers) THEN 'unknown reference'
                   WHEN length(transaction_type) > 20 THEN 'too long'
                   WHEN abs(amount) > 9999999999.99 THEN 'out of range' END AS broken
  FROM ledger_entries e
),
transactions AS (
  SELECT transaction_id, CASE WHEN good > 1 OR (good = 1 AND broken IS NOT NULL) THEN 'duplicate key'
                              ELSE coalesce(broken, 'accepted') END AS outcome
  FROM (SELECT *, count(*) FILTER (WHERE broken IS NULL) OVER (PARTITION BY transaction_id ORDER BY recorded_at
                                                               ROWS UNBOUNDED PRECEDING) AS good FROM checked)
),
others AS (
  SELECT 'account_balance' AS table_name, customer_id AS key, customer_id NOT IN (SELECT customer_id FROM good_customers) AS orphan,
         FALSE AS long, abs(balance) > 9999999999.99 AS wide FROM account_balance
  UNION ALL SELECT 'daily_balance', record_id, customer_id NOT IN (SELECT customer_id FROM good_customers),
         FALSE, abs(balance) > 9999999999.99 FROM daily_balance
  UNION ALL SELECT 'evaluates', evaluator_id, customer_id NOT IN (SELECT customer_id FROM good_customers),
         FALSE, abs(score) > 999 FROM evaluates
  UNION ALL SELECT 'suspicious_activity', activity_id, customer_id NOT IN (SELECT customer_id FROM good_customers),
         length(description) > 255, FALSE FROM suspicious_activity
  UNION ALL SELECT 'suspicious_transactions', suspicious_id,
         transaction_id NOT IN (SELECT transaction_id FROM transactions WHERE outcome = 'accepted'), length(reason) > 255, FALSE
  FROM suspicious_transactions
),
judged AS (
  SELECT table_name, key, CASE WHEN orphan THEN 'unknown reference' WHEN long THEN 'too long' WHEN wide THEN 'out of range' END AS broken
  FROM others
),
outcomes AS (
  SELECT 'bank_customers' AS table_name, outcome FROM customers
  UNION ALL SELECT 'ledger_entries', outcome FROM transactions
  UNION ALL SELECT table_name, CASE WHEN broken IS NULL AND row_number() OVER (PARTITION BY table_name, key, broken IS NULL) > 1
                                    THEN 'duplicate key' ELSE coalesce(broken, 'accepted') END FROM judged
)
SELECT table_name, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
