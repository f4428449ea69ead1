-- Per reference column: rows, NULL, dangling references and distinct dangling values.
SELECT 'resources' AS table_name, 'status_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE x.status_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE x.status_id IS NOT NULL AND k.id IS NULL) AS dangling_refs,
       count(DISTINCT x.status_id) FILTER (WHERE x.status_id IS NOT NULL AND k.id IS NULL) AS dangling_keys
FROM resources x
LEFT JOIN (SELECT DISTINCT id FROM statuses WHERE id IS NOT NULL) k ON x.status_id = k.id
UNION ALL
SELECT 'resources' AS table_name, 'location_prefix_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE x.location_prefix_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE x.location_prefix_id IS NOT NULL AND k.id IS NULL) AS dangling_refs,
       count(DISTINCT x.location_prefix_id) FILTER (WHERE x.location_prefix_id IS NOT NULL AND k.id IS NULL) AS dangling_keys
FROM resources x
LEFT JOIN (SELECT DISTINCT id FROM location_prefixes WHERE id IS NOT NULL) k ON x.location_prefix_id = k.id
UNION ALL
SELECT 'resources' AS table_name, 'recipe_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE x.recipe_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE x.recipe_id IS NOT NULL AND k.id IS NULL) AS dangling_refs,
       count(DISTINCT x.recipe_id) FILTER (WHERE x.recipe_id IS NOT NULL AND k.id IS NULL) AS dangling_keys
FROM resources x
LEFT JOIN (SELECT DISTINCT id FROM recipes WHERE id IS NOT NULL) k ON x.recipe_id = k.id
UNION ALL
SELECT 'rdatapaths' AS table_name, 'resource_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE x.resource_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE x.resource_id IS NOT NULL AND k.id IS NULL) AS dangling_refs,
       count(DISTINCT x.resource_id) FILTER (WHERE x.resource_id IS NOT NULL AND k.id IS NULL) AS dangling_keys
FROM rdatapaths x
LEFT JOIN (SELECT DISTINCT id FROM resources WHERE id IS NOT NULL) k ON x.resource_id = k.id
UNION ALL
SELECT 'release_versions' AS table_name, 'resource_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE x.resource_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE x.resource_id IS NOT NULL AND k.id IS NULL) AS dangling_refs,
       count(DISTINCT x.resource_id) FILTER (WHERE x.resource_id IS NOT NULL AND k.id IS NULL) AS dangling_keys
FROM release_versions x
LEFT JOIN (SELECT DISTINCT id FROM resources WHERE id IS NOT NULL) k ON x.resource_id = k.id
UNION ALL
SELECT 'input_sources' AS table_name, 'resource_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE x.resource_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE x.resource_id IS NOT NULL AND k.id IS NULL) AS dangling_refs,
       count(DISTINCT x.resource_id) FILTER (WHERE x.resource_id IS NOT NULL AND k.id IS NULL) AS dangling_keys
FROM input_sources x
LEFT JOIN (SELECT DISTINCT id FROM resources WHERE id IS NOT NULL) k ON x.resource_id = k.id
UNION ALL
SELECT 'tags' AS table_name, 'resource_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE x.resource_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE x.resource_id IS NOT NULL AND k.id IS NULL) AS dangling_refs,
       count(DISTINCT x.resource_id) FILTER (WHERE x.resource_id IS NOT NULL AND k.id IS NULL) AS dangling_keys
FROM tags x
LEFT JOIN (SELECT DISTINCT id FROM resources WHERE id IS NOT NULL) k ON x.resource_id = k.id
