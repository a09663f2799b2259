SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS reports,
       CAST(COUNT(*) FILTER (WHERE report_date BETWEEN DATE '2023-06-30' AND DATE '2024-06-30') AS BIGINT) AS recent_reports,
       MIN(report_date) AS first_report, MAX(report_date) AS last_report,
       customer_id IN (SELECT customer_id FROM bank_customers) AS known_customer
FROM suspicious_activity WHERE customer_id IS NOT NULL GROUP BY customer_id
