-- Final state of the class-set stream: the class sets over the whole files table.
SELECT resource_id, list(DISTINCT rdataclass ORDER BY rdataclass NULLS LAST) AS rdataclass, count(*) AS n_files
FROM rdatapaths
WHERE resource_id IS NOT NULL
GROUP BY resource_id
