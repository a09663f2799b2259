SELECT claim_id, CAST(COUNT(*) AS BIGINT) AS payment_count,
       CAST(SUM(amount_payment) AS DECIMAL(38,2)) AS total_paid,
       MIN(payment_date) AS first_payment, MAX(payment_date) AS last_payment
FROM payments GROUP BY claim_id HAVING COUNT(*) >= 2
