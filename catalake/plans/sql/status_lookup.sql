-- Status id of each resource decoded through statuses.
SELECT r.id AS resource_id, r.status_id, s.status
FROM resources r
LEFT JOIN statuses s ON r.status_id = s.id
