WITH {ledger}
SELECT c.is_vip, CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(COUNT(*) FILTER (WHERE l.amount > 5000) AS BIGINT) AS high_value_transactions,
       CAST(SUM(CASE WHEN l.amount > 5000 THEN l.amount END) AS DECIMAL(38,2)) AS high_value_total,
       COUNT(*) FILTER (WHERE l.amount > 5000) / COUNT(*) AS high_value_share
FROM ledger l JOIN bank_customers c ON c.customer_id = l.customer_id
GROUP BY c.is_vip
