WITH {ledger}
SELECT transaction_id, customer_id, transaction_date, recorded_at,
       epoch_us(recorded_at - transaction_date) / 3600000000.0 AS delay_hours
FROM ledger
WHERE transaction_date IS NOT NULL AND recorded_at > transaction_date + INTERVAL 24 HOUR
