WITH {ledger}
SELECT transaction_id, customer_id, transaction_date,
       CAST(signed AS DECIMAL(38,2)) AS signed_amount,
       CAST(SUM(signed) OVER (PARTITION BY customer_id
                              ORDER BY transaction_date NULLS LAST, transaction_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_balance
FROM ledger WHERE customer_id IS NOT NULL
