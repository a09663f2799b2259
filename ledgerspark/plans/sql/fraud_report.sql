WITH {ledger}, {signals}
SELECT c.customer_id, c.full_name, c.account_type, c.country, c.is_vip,
       CAST(s.ds AS DOUBLE) / NULLIF(s.dn, 0) AS avg_deposit,
       CAST(s.d2med / 2 AS DOUBLE) AS median_deposit,
       CAST(s.ws AS DOUBLE) / NULLIF(s.wn, 0) AS avg_withdrawal,
       CAST(s.w2med / 2 AS DOUBLE) AS median_withdrawal,
       CAST(s.dated_balance AS DECIMAL(38,2)) AS latest_balance,
       CAST(s.cross_country AS BIGINT) AS cross_country_withdrawals,
       CAST(s.duplicates AS BIGINT) AS duplicate_transactions,
       CAST(s.self_transfers AS BIGINT) AS self_transfers,
       CASE WHEN s.cross_country > 1 OR s.duplicates > 2 OR s.self_transfers > 0 THEN 'High Risk'
            WHEN s.ws > s.w2med * s.wn THEN 'Moderate Risk'
            ELSE 'Low Risk' END AS risk_level
FROM bank_customers c LEFT JOIN stats s ON s.customer_id = c.customer_id
ORDER BY risk_level DESC NULLS FIRST, duplicate_transactions DESC NULLS FIRST, is_vip DESC NULLS FIRST, customer_id
