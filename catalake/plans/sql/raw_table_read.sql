-- input_sources exactly as stored.
SELECT * FROM input_sources
