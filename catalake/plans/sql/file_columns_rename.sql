-- File columns in curated names and order.
SELECT id AS rdatapath_id, resource_id, rdatapath, rdataclass AS file_rdataclass, dispatchclass
FROM rdatapaths
