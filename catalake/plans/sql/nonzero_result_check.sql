-- Non-zero check of coordinate_1_based over all resources and those removed before added.
SELECT 'all' AS variant, count(*) AS rows,
       count(*) FILTER (WHERE coordinate_1_based = 0) AS zeros,
       count(*) FILTER (WHERE coordinate_1_based IS NULL) AS nulls,
       count(*) > 0 AND count(*) FILTER (WHERE coordinate_1_based = 0) < count(*) AS passed
FROM resources
UNION ALL
SELECT 'removed' AS variant, count(*) AS rows,
       count(*) FILTER (WHERE coordinate_1_based = 0) AS zeros,
       count(*) FILTER (WHERE coordinate_1_based IS NULL) AS nulls,
       count(*) > 0 AND count(*) FILTER (WHERE coordinate_1_based = 0) < count(*) AS passed
FROM resources
WHERE rdatadateremoved < rdatadateadded
