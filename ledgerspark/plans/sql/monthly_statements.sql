WITH {ledger},
rows AS (
  SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS month, transaction_type,
         COALESCE(amount, 0) AS amt, COALESCE(signed, 0) AS s
  FROM ledger WHERE customer_id IS NOT NULL AND day IS NOT NULL
),
months AS (
  SELECT customer_id, month,
         SUM(CASE WHEN transaction_type = 'Deposit' THEN amt ELSE 0 END) AS d,
         SUM(CASE WHEN transaction_type = 'Withdrawal' THEN amt ELSE 0 END) AS w,
         SUM(CASE WHEN transaction_type IS NULL OR transaction_type NOT IN ('Deposit', 'Withdrawal') THEN amt ELSE 0 END) AS o
  FROM rows GROUP BY customer_id, month
)
SELECT m.customer_id, m.month,
       CAST(COALESCE((SELECT SUM(s) FROM rows r WHERE r.customer_id = m.customer_id AND r.month < m.month), 0) AS DECIMAL(38,2)) AS opening_balance,
       CAST(d AS DECIMAL(38,2)) AS deposits, CAST(w AS DECIMAL(38,2)) AS withdrawals, CAST(o AS DECIMAL(38,2)) AS other_debits,
       CAST(COALESCE((SELECT SUM(s) FROM rows r WHERE r.customer_id = m.customer_id AND r.month <= m.month), 0) AS DECIMAL(38,2)) AS closing_balance
FROM months m
