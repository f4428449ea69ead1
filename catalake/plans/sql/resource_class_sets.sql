-- Per resource id of the files: sorted distinct classes (NULL kept) and file count.
SELECT resource_id, list(DISTINCT rdataclass ORDER BY rdataclass NULLS LAST) AS rdataclass, count(*) AS n_files
FROM rdatapaths
WHERE resource_id IS NOT NULL
GROUP BY resource_id
