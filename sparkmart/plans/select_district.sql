-- Every district row with all of its columns.
SELECT * FROM district
