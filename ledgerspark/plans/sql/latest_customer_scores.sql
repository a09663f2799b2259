SELECT evaluator_id, customer_id, evaluation_date, score FROM evaluates e
WHERE customer_id IS NOT NULL
  AND evaluation_date = (SELECT MAX(evaluation_date) FROM evaluates f WHERE f.customer_id = e.customer_id)
