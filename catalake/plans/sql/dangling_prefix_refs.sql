-- Distinct non-NULL location_prefix_id values of resources that location_prefixes does not define.
SELECT location_prefix_id, count(*) AS n_resources
FROM resources r
WHERE location_prefix_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM location_prefixes t WHERE t.id = r.location_prefix_id)
GROUP BY location_prefix_id
