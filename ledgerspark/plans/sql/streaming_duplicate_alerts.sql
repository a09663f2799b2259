WITH {ledger},
ordered AS (
  SELECT transaction_id, customer_id, day, amount,
         row_number() OVER w AS pos, first_value(transaction_id) OVER w AS first_transaction_id
  FROM ledger WHERE customer_id IS NOT NULL AND day IS NOT NULL AND amount IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id, day, amount ORDER BY recorded_at, transaction_id)
)
SELECT transaction_id, customer_id, day, amount, first_transaction_id FROM ordered WHERE pos > 1
