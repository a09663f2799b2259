WITH {ledger},
versions AS (
  SELECT e.transaction_id, l.customer_id, e.recorded_at, l.day,
         coalesce(CASE WHEN e.transaction_type = 'Deposit' THEN e.amount ELSE -e.amount END, 0) AS value,
         coalesce(l.signed, 0) AS counted_value
  FROM ledger_entries e JOIN ledger l USING (transaction_id)
),
posted AS (
  SELECT b.customer_id, v.transaction_id, any_value(CASE WHEN v.day <= b.last_update THEN v.counted_value ELSE 0 END) AS counted,
         coalesce(arg_max(v.value, v.recorded_at) FILTER (WHERE CAST(v.recorded_at AS DATE) <= b.last_update), 0) AS posted
  FROM account_balance b JOIN versions v USING (customer_id) WHERE b.last_update IS NOT NULL GROUP BY ALL
),
totals AS (
  SELECT customer_id, sum(counted) AS counted, sum(posted - counted) AS explained,
         list(transaction_id ORDER BY transaction_id) FILTER (WHERE posted <> counted) AS ids
  FROM posted GROUP BY ALL
)
SELECT b.customer_id, last_update, balance, CASE WHEN last_update IS NOT NULL THEN coalesce(counted, 0) END,
       CASE WHEN last_update IS NOT NULL THEN balance - coalesce(counted, 0) END,
       CASE WHEN last_update IS NOT NULL THEN coalesce(explained, 0) END,
       CASE WHEN last_update IS NOT NULL THEN balance - coalesce(counted, 0) - coalesce(explained, 0) END,
       CASE WHEN last_update IS NOT NULL THEN coalesce(ids, []) END
FROM account_balance b LEFT JOIN totals USING (customer_id)
