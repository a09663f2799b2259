WITH {ledger}
SELECT customer_id, CAST(SUM(signed) AS DECIMAL(38,2)) AS final_balance,
       CAST(COUNT(*) AS BIGINT) AS transaction_count
FROM ledger WHERE customer_id IS NOT NULL GROUP BY customer_id
