-- Files with a NULL or dangling resource id.
SELECT rp.id AS rdatapath_id, rp.resource_id, rp.rdatapath, rp.rdataclass,
       CASE WHEN rp.resource_id IS NULL THEN 'null_key' ELSE 'dangling' END AS reason
FROM rdatapaths rp
WHERE rp.resource_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM resources r WHERE r.id = rp.resource_id)
