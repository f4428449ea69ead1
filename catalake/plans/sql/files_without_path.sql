-- Files whose relative path is NULL.
SELECT * FROM rdatapaths WHERE rdatapath IS NULL
