-- tags against tags with each distinct row once: extra copies are left-only rows.
SELECT true AS same_schema,
       CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS left_only,
       CAST(0 AS BIGINT) AS right_only,
       coalesce(sum(c - 1), 0) = 0 AS passed
FROM (SELECT count(*) AS c FROM tags GROUP BY id, tag, resource_id) g
