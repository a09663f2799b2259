SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS claims,
       CAST(SUM(claim_amount) AS DECIMAL(38,2)) AS claimed_total,
       CAST(COUNT(*) FILTER (WHERE lower(trim(status)) = 'pending') AS BIGINT) AS pending,
       CAST(COUNT(*) FILTER (WHERE lower(trim(status)) IN ('approved', 'processed')) AS BIGINT) AS approved,
       CAST(COUNT(*) FILTER (WHERE lower(trim(status)) = 'rejected') AS BIGINT) AS rejected,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS claimants
FROM claims WHERE claim_date IS NOT NULL GROUP BY 1
