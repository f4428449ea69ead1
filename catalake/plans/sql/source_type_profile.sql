-- input_sources per source type as stored (NULL is a value): rows and distinct resources, with the
-- type trimmed of spaces and lower-cased, the rows of that normalized type and its stored variants.
WITH stored AS (
    SELECT sourcetype, count(*) AS n, count(DISTINCT resource_id) AS resources
    FROM input_sources
    GROUP BY sourcetype
)
SELECT sourcetype,
       lower(trim(sourcetype)) AS normalized_sourcetype,
       CAST(n AS BIGINT) AS rows,
       CAST(resources AS BIGINT) AS resources,
       CAST(sum(n) OVER (PARTITION BY lower(trim(sourcetype))) AS BIGINT) AS normalized_rows,
       CAST(count(*) OVER (PARTITION BY lower(trim(sourcetype))) AS BIGINT) AS variants
FROM stored
