-- Per resources column: row count and exact distinct non-NULL count.
SELECT 'id' AS column_name, count(*) AS rows, count(DISTINCT id) AS distinct_values FROM resources
UNION ALL
SELECT 'ah_id' AS column_name, count(*) AS rows, count(DISTINCT ah_id) AS distinct_values FROM resources
UNION ALL
SELECT 'title' AS column_name, count(*) AS rows, count(DISTINCT title) AS distinct_values FROM resources
UNION ALL
SELECT 'dataprovider' AS column_name, count(*) AS rows, count(DISTINCT dataprovider) AS distinct_values FROM resources
UNION ALL
SELECT 'species' AS column_name, count(*) AS rows, count(DISTINCT species) AS distinct_values FROM resources
UNION ALL
SELECT 'taxonomyid' AS column_name, count(*) AS rows, count(DISTINCT taxonomyid) AS distinct_values FROM resources
UNION ALL
SELECT 'genome' AS column_name, count(*) AS rows, count(DISTINCT genome) AS distinct_values FROM resources
UNION ALL
SELECT 'description' AS column_name, count(*) AS rows, count(DISTINCT description) AS distinct_values FROM resources
UNION ALL
SELECT 'coordinate_1_based' AS column_name, count(*) AS rows, count(DISTINCT coordinate_1_based) AS distinct_values FROM resources
UNION ALL
SELECT 'maintainer' AS column_name, count(*) AS rows, count(DISTINCT maintainer) AS distinct_values FROM resources
UNION ALL
SELECT 'status_id' AS column_name, count(*) AS rows, count(DISTINCT status_id) AS distinct_values FROM resources
UNION ALL
SELECT 'location_prefix_id' AS column_name, count(*) AS rows, count(DISTINCT location_prefix_id) AS distinct_values FROM resources
UNION ALL
SELECT 'recipe_id' AS column_name, count(*) AS rows, count(DISTINCT recipe_id) AS distinct_values FROM resources
UNION ALL
SELECT 'rdatadateadded' AS column_name, count(*) AS rows, count(DISTINCT rdatadateadded) AS distinct_values FROM resources
UNION ALL
SELECT 'rdatadateremoved' AS column_name, count(*) AS rows, count(DISTINCT rdatadateremoved) AS distinct_values FROM resources
UNION ALL
SELECT 'record_id' AS column_name, count(*) AS rows, count(DISTINCT record_id) AS distinct_values FROM resources
UNION ALL
SELECT 'preparerclass' AS column_name, count(*) AS rows, count(DISTINCT preparerclass) AS distinct_values FROM resources
