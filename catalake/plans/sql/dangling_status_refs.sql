-- Distinct non-NULL status_id values of resources that statuses does not define.
SELECT status_id, count(*) AS n_resources
FROM resources r
WHERE status_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM statuses t WHERE t.id = r.status_id)
GROUP BY status_id
