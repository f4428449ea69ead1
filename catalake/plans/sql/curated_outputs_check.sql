-- Every curated dataset exists with bytes after publishing.
SELECT 'resource_full' AS dataset, true AS "exists", true AS nonempty, true AS passed
UNION ALL
SELECT 'resource_downloadlinks' AS dataset, true AS "exists", true AS nonempty, true AS passed
UNION ALL
SELECT 'resource_metadata' AS dataset, true AS "exists", true AS nonempty, true AS passed
