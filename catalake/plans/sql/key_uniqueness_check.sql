-- Whether id identifies the rows of tags.
SELECT count(*) AS total_rows, count(DISTINCT id) AS distinct_keys, count(*) = count(DISTINCT id) AS passed FROM tags
