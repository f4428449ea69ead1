-- Per raw table: rows, NULL ids, distinct ids, uniqueness and non-emptiness.
SELECT 'resources' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(DISTINCT id) AS distinct_ids, count(*) = count(DISTINCT id) AS "unique", count(*) > 0 AS nonempty
FROM resources
UNION ALL
SELECT 'rdatapaths' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(DISTINCT id) AS distinct_ids, count(*) = count(DISTINCT id) AS "unique", count(*) > 0 AS nonempty
FROM rdatapaths
UNION ALL
SELECT 'statuses' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(DISTINCT id) AS distinct_ids, count(*) = count(DISTINCT id) AS "unique", count(*) > 0 AS nonempty
FROM statuses
UNION ALL
SELECT 'location_prefixes' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(DISTINCT id) AS distinct_ids, count(*) = count(DISTINCT id) AS "unique", count(*) > 0 AS nonempty
FROM location_prefixes
UNION ALL
SELECT 'recipes' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(DISTINCT id) AS distinct_ids, count(*) = count(DISTINCT id) AS "unique", count(*) > 0 AS nonempty
FROM recipes
UNION ALL
SELECT 'release_versions' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(DISTINCT id) AS distinct_ids, count(*) = count(DISTINCT id) AS "unique", count(*) > 0 AS nonempty
FROM release_versions
UNION ALL
SELECT 'input_sources' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(DISTINCT id) AS distinct_ids, count(*) = count(DISTINCT id) AS "unique", count(*) > 0 AS nonempty
FROM input_sources
UNION ALL
SELECT 'tags' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(DISTINCT id) AS distinct_ids, count(*) = count(DISTINCT id) AS "unique", count(*) > 0 AS nonempty
FROM tags
