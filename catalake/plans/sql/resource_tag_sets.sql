-- Distinct tags of each resource as stored; exact copies of a tag row count once.
WITH per_resource AS (
  SELECT resource_id, count(*) AS tag_rows, list_sort(list(DISTINCT tag) FILTER (tag IS NOT NULL)) AS known, bool_or(tag IS NULL) AS has_null
  FROM (SELECT DISTINCT * FROM tags) GROUP BY resource_id
)
SELECT r.id, CASE WHEN has_null THEN list_append(coalesce(known, []), NULL) ELSE coalesce(known, []) END, coalesce(tag_rows, 0)
FROM resources r LEFT JOIN per_resource t ON t.resource_id = r.id
