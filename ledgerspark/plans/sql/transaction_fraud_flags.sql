WITH {ledger}
SELECT l.transaction_id, l.customer_id, l.day,
       COALESCE(l.day IS NOT NULL AND l.location IS NOT NULL AND EXISTS (
         SELECT 1 FROM ledger o WHERE o.customer_id = l.customer_id AND o.day = l.day
           AND o.transaction_type = 'Withdrawal' AND o.location IS NOT NULL AND o.location <> l.location), FALSE)
         AS cross_country,
       COALESCE(l.day IS NOT NULL AND l.amount IS NOT NULL AND EXISTS (
         SELECT 1 FROM ledger o WHERE o.customer_id = l.customer_id AND o.day = l.day
           AND o.amount = l.amount AND o.transaction_id <> l.transaction_id), FALSE) AS duplicate,
       COALESCE(l.transaction_type = 'Transfer' AND l.destination_customer = l.customer_id, FALSE) AS self_transfer
FROM ledger l WHERE l.customer_id IS NOT NULL
