-- Offered resources with a source that changed on a later day than they were added.
SELECT r.id, any_value(c.recipe), any_value(c.package),
       count(*) FILTER (s.sourcelastmodifieddate::DATE > r.rdatadateadded) AS changed,
       max(s.sourcelastmodifieddate) FILTER (s.sourcelastmodifieddate::DATE > r.rdatadateadded),
       count(*), sum(s.sourcesize), (SELECT count(*) FROM rdatapaths f WHERE f.resource_id = r.id)
FROM resources r JOIN input_sources s ON s.resource_id = r.id LEFT JOIN recipes c ON c.id = r.recipe_id
WHERE r.rdatadateremoved IS NULL GROUP BY r.id HAVING changed > 0
