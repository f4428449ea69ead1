-- Per distinct resource id: distinct release versions as text, ascending with NULL kept and last
-- (empty when no release row names it), and the number of release rows naming it.
WITH sets AS (
    SELECT resource_id,
           list(DISTINCT release_version ORDER BY release_version NULLS LAST) AS release_versions,
           count(*) AS n_release_rows
    FROM release_versions
    WHERE resource_id IS NOT NULL
    GROUP BY resource_id
)
SELECT r.id AS resource_id,
       coalesce(s.release_versions, CAST([] AS VARCHAR[])) AS release_versions,
       CAST(coalesce(s.n_release_rows, 0) AS BIGINT) AS n_release_rows
FROM (SELECT DISTINCT id FROM resources) r
LEFT JOIN sets s ON s.resource_id = r.id
