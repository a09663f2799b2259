WITH {ledger},
lines AS (
  SELECT customer_id, transaction_id, day, signed > 0 AS incoming, abs(signed) AS size,
         sum(abs(signed)) OVER (PARTITION BY customer_id, signed > 0 ORDER BY transaction_date NULLS LAST, transaction_id) AS upto
  FROM ledger WHERE customer_id IS NOT NULL AND signed <> 0
)
SELECT i.customer_id, i.transaction_id, o.transaction_id,
       least(i.upto, o.upto) - greatest(i.upto - i.size, o.upto - o.size), o.day - i.day
FROM lines i JOIN lines o ON i.customer_id = o.customer_id AND i.incoming AND NOT o.incoming
 AND i.upto > o.upto - o.size AND o.upto > i.upto - i.size
