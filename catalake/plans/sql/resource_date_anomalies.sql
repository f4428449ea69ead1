-- Resources removed before they were added, or dated earlier than a lower id of their batch.
WITH dated AS (
  SELECT id, record_id, rdatadateadded AS added, rdatadateremoved AS removed,
         CASE WHEN record_id IS NOT NULL THEN
           max(rdatadateadded) OVER (PARTITION BY record_id ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS latest
  FROM resources
)
SELECT id, record_id, added, removed, coalesce(removed < added, false), coalesce(added < latest, false),
       CASE WHEN added < latest THEN date_diff('day', added, latest) END
FROM dated WHERE removed < added OR added < latest
