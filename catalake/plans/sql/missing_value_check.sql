-- Per resources column: NULL count (no float columns) and pass when zero.
SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS missing, count(*) FILTER (WHERE id IS NULL) = 0 AS passed FROM resources
UNION ALL
SELECT 'ah_id' AS column_name, count(*) FILTER (WHERE ah_id IS NULL) AS missing, count(*) FILTER (WHERE ah_id IS NULL) = 0 AS passed FROM resources
UNION ALL
SELECT 'title' AS column_name, count(*) FILTER (WHERE title IS NULL) AS missing, count(*) FILTER (WHERE title IS NULL) = 0 AS passed FROM resources
UNION ALL
SELECT 'dataprovider' AS column_name, count(*) FILTER (WHERE dataprovider IS NULL) AS missing, count(*) FILTER (WHERE dataprovider IS NULL) = 0 AS passed FROM resources
UNION ALL
SELECT 'species' AS column_name, count(*) FILTER (WHERE species IS NULL) AS missing, count(*) FILTER (WHERE species IS NULL) = 0 AS passed FROM resources
UNION ALL
SELECT 'taxonomyid' AS column_name, count(*) FILTER (WHERE taxonomyid IS NULL) AS missing, count(*) FILTER (WHERE taxonomyid IS NULL) = 0 AS passed FROM resources
UNION ALL
SELECT 'genome' AS column_name, count(*) FILTER (WHERE genome IS NULL) AS missing, count(*) FILTER (WHERE genome IS NULL) = 0 AS passed FROM resources
UNION ALL
SELECT 'description' AS column_name, count(*) FILTER (WHERE description IS NULL) AS missing, count(*) FILTER (WHERE description IS NULL) = 0 AS passed FROM resources
UNION ALL
SELECT 'coordinate_1_based' AS column_name, count(*) FILTER (WHERE coordinate_1_based IS NULL) AS missing, count(*) FILTER (WHERE coordinate_1_based IS NULL) = 0 AS passed FROM resources
UNION ALL
SELECT 'maintainer' AS column_name, count(*) FILTER (WHERE maintainer IS NULL) AS missing, count(*) FILTER (WHERE maintainer IS NULL) = 0 AS passed FROM resources
UNION ALL
SELECT 'status_id' AS column_name, count(*) FILTER (WHERE status_id IS NULL) AS missing, count(*) FILTER (WHERE status_id IS NULL) = 0 AS passed FROM resources
UNION ALL
SELECT 'location_prefix_id' AS column_name, count(*) FILTER (WHERE location_prefix_id IS NULL) AS missing, count(*) FILTER (WHERE location_prefix_id IS NULL) = 0 AS passed FROM resources
UNION ALL
SELECT 'recipe_id' AS column_name, count(*) FILTER (WHERE recipe_id IS NULL) AS missing, count(*) FILTER (WHERE recipe_id IS NULL) = 0 AS passed FROM resources
UNION ALL
SELECT 'rdatadateadded' AS column_name, count(*) FILTER (WHERE rdatadateadded IS NULL) AS missing, count(*) FILTER (WHERE rdatadateadded IS NULL) = 0 AS passed FROM resources
UNION ALL
SELECT 'rdatadateremoved' AS column_name, count(*) FILTER (WHERE rdatadateremoved IS NULL) AS missing, count(*) FILTER (WHERE rdatadateremoved IS NULL) = 0 AS passed FROM resources
UNION ALL
SELECT 'record_id' AS column_name, count(*) FILTER (WHERE record_id IS NULL) AS missing, count(*) FILTER (WHERE record_id IS NULL) = 0 AS passed FROM resources
UNION ALL
SELECT 'preparerclass' AS column_name, count(*) FILTER (WHERE preparerclass IS NULL) AS missing, count(*) FILTER (WHERE preparerclass IS NULL) = 0 AS passed FROM resources
