-- Distinct resources no file points at.
SELECT DISTINCT r.id AS resource_id, r.ah_id, r.title
FROM resources r
WHERE NOT EXISTS (SELECT 1 FROM rdatapaths rp WHERE rp.resource_id = r.id)
