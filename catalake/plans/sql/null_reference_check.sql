-- Per reference column: NULL count; dangling values are not counted.
SELECT 'resources' AS table_name, 'status_id' AS column_name, count(*) FILTER (WHERE status_id IS NULL) AS nulls,
       count(*) FILTER (WHERE status_id IS NULL) = 0 AS passed
FROM resources
UNION ALL
SELECT 'resources' AS table_name, 'location_prefix_id' AS column_name, count(*) FILTER (WHERE location_prefix_id IS NULL) AS nulls,
       count(*) FILTER (WHERE location_prefix_id IS NULL) = 0 AS passed
FROM resources
UNION ALL
SELECT 'resources' AS table_name, 'recipe_id' AS column_name, count(*) FILTER (WHERE recipe_id IS NULL) AS nulls,
       count(*) FILTER (WHERE recipe_id IS NULL) = 0 AS passed
FROM resources
UNION ALL
SELECT 'rdatapaths' AS table_name, 'resource_id' AS column_name, count(*) FILTER (WHERE resource_id IS NULL) AS nulls,
       count(*) FILTER (WHERE resource_id IS NULL) = 0 AS passed
FROM rdatapaths
UNION ALL
SELECT 'release_versions' AS table_name, 'resource_id' AS column_name, count(*) FILTER (WHERE resource_id IS NULL) AS nulls,
       count(*) FILTER (WHERE resource_id IS NULL) = 0 AS passed
FROM release_versions
UNION ALL
SELECT 'input_sources' AS table_name, 'resource_id' AS column_name, count(*) FILTER (WHERE resource_id IS NULL) AS nulls,
       count(*) FILTER (WHERE resource_id IS NULL) = 0 AS passed
FROM input_sources
UNION ALL
SELECT 'tags' AS table_name, 'resource_id' AS column_name, count(*) FILTER (WHERE resource_id IS NULL) AS nulls,
       count(*) FILTER (WHERE resource_id IS NULL) = 0 AS passed
FROM tags
