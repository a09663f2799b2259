SELECT * FROM evaluates e
WHERE (SELECT COUNT(*) FROM evaluates d WHERE d.evaluator_id = e.evaluator_id) = 1
  AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM bank_customers WHERE customer_id IS NOT NULL))
  AND (score IS NULL OR score BETWEEN -999 AND 999)
