WITH paid AS (
  SELECT claim_id, COUNT(*) AS payment_count, SUM(amount_payment) AS total_paid
  FROM payments GROUP BY claim_id
),
j AS (
  SELECT p.*, (SELECT COUNT(*) FROM claims c WHERE c.claim_id = p.claim_id) AS matches,
         (SELECT MIN(claim_amount) FROM claims c WHERE c.claim_id = p.claim_id) AS amt,
         (SELECT MIN(status) FROM claims c WHERE c.claim_id = p.claim_id) AS st
  FROM paid p
),
issues AS (
  SELECT claim_id, 'unknown claim' AS issue, * FROM j WHERE matches = 0
  UNION ALL SELECT claim_id, 'ambiguous claim', * FROM j WHERE matches > 1
  UNION ALL SELECT claim_id, 'not approved', * FROM j
    WHERE matches = 1 AND (st IS NULL OR lower(trim(st)) NOT IN ('approved', 'processed'))
  UNION ALL SELECT claim_id, 'amount mismatch', * FROM j
    WHERE matches = 1 AND (total_paid IS NULL OR amt IS NULL OR total_paid <> amt)
  UNION ALL SELECT claim_id, 'paid twice', * FROM j WHERE payment_count > 1
)
SELECT claim_id, issue, CAST(payment_count AS BIGINT) AS payment_count,
       CAST(total_paid AS DECIMAL(38,2)) AS total_paid,
       CAST(CASE WHEN matches = 1 THEN amt END AS DECIMAL(10,2)) AS claim_amount
FROM issues
