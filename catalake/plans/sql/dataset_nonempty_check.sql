-- Non-emptiness of each raw table and of the statuses named Unknown.
SELECT 'resources' AS input_name, count(*) > 0 AS passed FROM resources
UNION ALL
SELECT 'rdatapaths' AS input_name, count(*) > 0 AS passed FROM rdatapaths
UNION ALL
SELECT 'statuses' AS input_name, count(*) > 0 AS passed FROM statuses
UNION ALL
SELECT 'location_prefixes' AS input_name, count(*) > 0 AS passed FROM location_prefixes
UNION ALL
SELECT 'recipes' AS input_name, count(*) > 0 AS passed FROM recipes
UNION ALL
SELECT 'release_versions' AS input_name, count(*) > 0 AS passed FROM release_versions
UNION ALL
SELECT 'input_sources' AS input_name, count(*) > 0 AS passed FROM input_sources
UNION ALL
SELECT 'tags' AS input_name, count(*) > 0 AS passed FROM tags
UNION ALL
SELECT 'statuses_unknown' AS input_name, count(*) > 0 AS passed FROM statuses WHERE status = 'Unknown'
