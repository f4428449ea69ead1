-- Location prefix id of each resource decoded through location_prefixes.
SELECT r.id AS resource_id, r.location_prefix_id, lp.location_prefix
FROM resources r
LEFT JOIN location_prefixes lp ON r.location_prefix_id = lp.id
