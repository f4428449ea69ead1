-- Resources carried by a release or by the one before it, but not by both.
WITH named AS (SELECT * FROM release_versions WHERE regexp_full_match(release_version, '[0-9]+\.[0-9]+')),
places AS (
  SELECT release_version AS v, row_number() OVER (ORDER BY split_part(release_version, '.', 1)::HUGEINT, split_part(release_version, '.', 2)::HUGEINT, release_version) AS i
  FROM (SELECT DISTINCT release_version FROM named)
), carried AS (
  SELECT DISTINCT i, r.id, r.title FROM named n JOIN places p ON p.v = n.release_version JOIN resources r ON r.id = n.resource_id
)
SELECT p.v, coalesce(a.id, b.id), q.v, CASE WHEN b.id IS NULL THEN 'added' ELSE 'dropped' END, coalesce(a.title, b.title)
FROM carried a FULL JOIN (SELECT i + 1 AS i, id, title FROM carried) b ON a.i = b.i AND a.id = b.id
JOIN places p ON p.i = coalesce(a.i, b.i) LEFT JOIN places q ON q.i = p.i - 1
WHERE a.id IS NULL OR b.id IS NULL
