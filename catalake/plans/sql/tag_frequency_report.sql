-- Per tag as stored (NULL is a value): rows with exact repeated rows counted once, rows as
-- stored, and distinct non-NULL resources.
SELECT tag,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(copies) AS BIGINT) AS stored_rows,
       CAST(count(DISTINCT resource_id) AS BIGINT) AS resources
FROM (SELECT id, tag, resource_id, count(*) AS copies FROM tags GROUP BY id, tag, resource_id) t
GROUP BY tag
