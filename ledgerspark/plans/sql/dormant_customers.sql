WITH {ledger}
SELECT c.customer_id,
       (SELECT MAX(day) FROM ledger l WHERE l.customer_id = c.customer_id AND l.day < DATE '2023-06-30') AS last_day,
       (SELECT CAST(SUM(signed) AS DECIMAL(38,2)) FROM ledger l WHERE l.customer_id = c.customer_id) AS final_balance
FROM bank_customers c
WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.customer_id = c.customer_id
                  AND l.day BETWEEN DATE '2023-06-30' AND DATE '2024-06-30')
