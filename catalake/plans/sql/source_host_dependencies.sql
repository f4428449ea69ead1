-- Distinct URLs, resources and resources without another host, per upstream host.
WITH pieces AS (
  SELECT resource_id, trim(unnest(string_split(regexp_replace(sourceurl, ',\s*([A-Za-z][A-Za-z0-9+.-]*://)', chr(1) || '\1', 'g'), chr(1))), E' \t\r\n\f\v') AS url
  FROM input_sources
), urls AS (
  SELECT resource_id, url, nullif(lower(regexp_replace(regexp_replace(regexp_extract(url, '^.*?://([^/?#]*)', 1), '^.*@', ''), ':[0-9]+$', '')), '') AS host
  FROM pieces WHERE url <> ''
), uses AS (
  SELECT DISTINCT host, resource_id FROM urls WHERE resource_id IN (SELECT id FROM resources)
), hosts AS (
  SELECT *, count(*) OVER (PARTITION BY resource_id) AS n FROM uses
)
SELECT u.host, u.n, coalesce(h.n, 0), coalesce(h.alone, 0)
FROM (SELECT host, count(DISTINCT url) AS n FROM urls GROUP BY host) u
LEFT JOIN (SELECT host, count(*) AS n, count(*) FILTER (n = 1) AS alone FROM hosts GROUP BY host) h ON h.host IS NOT DISTINCT FROM u.host
