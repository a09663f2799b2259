-- Cleaned ledger shared by the banking oracles: first delivery per transaction_id.
ledger AS (
  SELECT *, CAST(transaction_date AS DATE) AS day,
         CASE WHEN transaction_type = 'Deposit' THEN amount ELSE -amount END AS signed
  FROM ledger_entries
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at) = 1
)
