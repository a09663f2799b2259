SELECT transaction_id, customer_id, transaction_type, amount, transaction_date, location,
       destination_customer, recorded_at
FROM ledger_entries
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at) = 1
