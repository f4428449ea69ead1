-- Per distinct resource id: the input_sources rows naming it, their summed known sizes, the latest
-- known modification time and the distinct source types as stored (ascending, NULL kept and last).
WITH per_resource AS (
    SELECT resource_id,
           count(*) AS n_sources,
           sum(sourcesize) AS total_sourcesize,
           max(sourcelastmodifieddate) AS latest_source_modified,
           list(DISTINCT sourcetype ORDER BY sourcetype NULLS LAST) AS sourcetypes
    FROM input_sources
    WHERE resource_id IS NOT NULL
    GROUP BY resource_id
)
SELECT r.id AS resource_id,
       CAST(coalesce(s.n_sources, 0) AS BIGINT) AS n_sources,
       CAST(s.total_sourcesize AS BIGINT) AS total_sourcesize,
       s.latest_source_modified,
       coalesce(s.sourcetypes, CAST([] AS VARCHAR[])) AS sourcetypes
FROM (SELECT DISTINCT id FROM resources) r
LEFT JOIN per_resource s ON s.resource_id = r.id
