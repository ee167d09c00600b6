-- The pitches that features and profiles start from.
SELECT * FROM pitches
