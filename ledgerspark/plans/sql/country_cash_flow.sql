WITH {ledger}
SELECT l.location, CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(COALESCE(SUM(l.amount) FILTER (WHERE l.transaction_type = 'Deposit'), 0) AS DECIMAL(38,2)) AS deposits,
       CAST(COALESCE(SUM(l.amount) FILTER (WHERE l.transaction_type = 'Withdrawal'), 0) AS DECIMAL(38,2)) AS withdrawals,
       CAST(COUNT(DISTINCT l.customer_id) AS BIGINT) AS customers,
       CAST(COUNT(*) FILTER (WHERE c.country IS NOT NULL AND l.location IS NOT NULL AND c.country <> l.location) AS BIGINT) AS foreign_transactions
FROM ledger l LEFT JOIN bank_customers c ON c.customer_id = l.customer_id
GROUP BY l.location
