-- Missing or unusual taxonomy values and the value that most other resources have.
WITH pairs AS (SELECT species, taxonomyid, count(*) AS n FROM resources WHERE species IS NOT NULL AND taxonomyid IS NOT NULL GROUP BY ALL),
ids AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY species ORDER BY n DESC, taxonomyid) = 1),
names AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY taxonomyid ORDER BY n DESC, species) = 1)
SELECT r.id, r.species, r.taxonomyid, CASE WHEN r.taxonomyid IS NULL THEN 'no_id' ELSE 'other_id' END, i.taxonomyid, NULL, i.n
FROM resources r JOIN ids i ON i.species = r.species WHERE r.taxonomyid IS DISTINCT FROM i.taxonomyid
UNION ALL
SELECT r.id, NULL, r.taxonomyid, 'no_species', NULL, s.species, s.n FROM resources r JOIN names s ON s.taxonomyid = r.taxonomyid WHERE r.species IS NULL
