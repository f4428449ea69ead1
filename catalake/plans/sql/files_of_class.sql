-- Files whose class is exactly GRanges.
SELECT * FROM rdatapaths WHERE rdataclass = 'GRanges'
