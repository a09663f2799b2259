SELECT * FROM claims c
WHERE (SELECT COUNT(*) FROM claims d WHERE d.claim_id = c.claim_id) = 1
  AND (policy_id IS NULL OR policy_id IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL))
  AND (status IS NULL OR length(status) <= 20)
