-- The fields in which each resource has each term.
WITH texts AS (
  SELECT id, 'title' AS field, title AS text FROM resources UNION ALL SELECT id, 'description', description FROM resources
  UNION ALL SELECT id, 'species', species FROM resources UNION ALL SELECT id, 'genome', genome FROM resources
  UNION ALL SELECT id, 'dataprovider', dataprovider FROM resources
  UNION ALL SELECT resource_id, 'tag', tag FROM tags WHERE resource_id IN (SELECT id FROM resources)
)
SELECT term, id, list_sort(list(DISTINCT field))
FROM (SELECT id, field, lower(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+'))) AS term FROM texts)
GROUP BY term, id
