-- Each file with its resource's full class list.
WITH s AS (
    SELECT resource_id, list(DISTINCT rdataclass ORDER BY rdataclass NULLS LAST) AS rdataclass, count(*) AS n_files
    FROM rdatapaths
    WHERE resource_id IS NOT NULL
    GROUP BY resource_id
)
SELECT rp.id AS rdatapath_id, rp.resource_id, rp.rdataclass AS file_rdataclass, s.rdataclass
FROM rdatapaths rp
LEFT JOIN s ON rp.resource_id = s.resource_id
