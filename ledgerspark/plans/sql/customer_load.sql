SELECT * FROM bank_customers c
WHERE (SELECT COUNT(*) FROM bank_customers d WHERE d.customer_id = c.customer_id) = 1
  AND (full_name IS NULL OR length(full_name) <= 100)
  AND (account_type IS NULL OR length(account_type) <= 20)
