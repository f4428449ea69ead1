-- Resources expanded to one row per file; childless resources padded with NULLs.
SELECT r.id AS resource_id, rp.id AS rdatapath_id, rp.rdatapath, rp.rdataclass
FROM resources r
LEFT JOIN rdatapaths rp ON rp.resource_id = r.id
