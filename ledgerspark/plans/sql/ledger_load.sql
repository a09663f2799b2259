WITH checked AS (
  SELECT e.*,
         CASE WHEN e.customer_id IS NOT NULL
                   AND e.customer_id NOT IN (SELECT customer_id FROM bank_customers WHERE customer_id IS NOT NULL)
                THEN 'unknown customer'
              WHEN length(e.transaction_type) > 20 THEN 'type too long'
              WHEN abs(e.amount) > 9999999999.99 THEN 'amount out of range' END AS invalid
  FROM ledger_entries e
),
firsts AS (
  SELECT * FROM checked WHERE invalid IS NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at) = 1
)
SELECT transaction_id, customer_id, transaction_type, CAST(amount AS DECIMAL(12,2)) AS amount,
       CAST(transaction_date AS DATE) AS transaction_date, location, destination_customer
FROM firsts
