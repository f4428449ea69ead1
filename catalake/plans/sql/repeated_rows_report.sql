-- Exact repeated rows of every raw table, per id.
SELECT 'resources' AS table_name, id, CAST(sum(c) AS BIGINT) AS copies
FROM (SELECT id, count(*) AS c FROM resources GROUP BY id, ah_id, title, dataprovider, species, taxonomyid, genome, description, coordinate_1_based, maintainer, status_id, location_prefix_id, recipe_id, rdatadateadded, rdatadateremoved, record_id, preparerclass HAVING count(*) > 1) g
GROUP BY id
UNION ALL
SELECT 'rdatapaths' AS table_name, id, CAST(sum(c) AS BIGINT) AS copies
FROM (SELECT id, count(*) AS c FROM rdatapaths GROUP BY id, rdatapath, rdataclass, resource_id, dispatchclass HAVING count(*) > 1) g
GROUP BY id
UNION ALL
SELECT 'statuses' AS table_name, id, CAST(sum(c) AS BIGINT) AS copies
FROM (SELECT id, count(*) AS c FROM statuses GROUP BY id, status HAVING count(*) > 1) g
GROUP BY id
UNION ALL
SELECT 'location_prefixes' AS table_name, id, CAST(sum(c) AS BIGINT) AS copies
FROM (SELECT id, count(*) AS c FROM location_prefixes GROUP BY id, location_prefix HAVING count(*) > 1) g
GROUP BY id
UNION ALL
SELECT 'recipes' AS table_name, id, CAST(sum(c) AS BIGINT) AS copies
FROM (SELECT id, count(*) AS c FROM recipes GROUP BY id, recipe, package HAVING count(*) > 1) g
GROUP BY id
UNION ALL
SELECT 'release_versions' AS table_name, id, CAST(sum(c) AS BIGINT) AS copies
FROM (SELECT id, count(*) AS c FROM release_versions GROUP BY id, release_version, resource_id HAVING count(*) > 1) g
GROUP BY id
UNION ALL
SELECT 'input_sources' AS table_name, id, CAST(sum(c) AS BIGINT) AS copies
FROM (SELECT id, count(*) AS c FROM input_sources GROUP BY id, sourcesize, sourceurl, sourceversion, sourcemd5, sourcelastmodifieddate, resource_id, sourcetype HAVING count(*) > 1) g
GROUP BY id
UNION ALL
SELECT 'tags' AS table_name, id, CAST(sum(c) AS BIGINT) AS copies
FROM (SELECT id, count(*) AS c FROM tags GROUP BY id, tag, resource_id HAVING count(*) > 1) g
GROUP BY id
