SELECT * FROM players WHERE key_mlbam IN (SELECT batter FROM plate_appearances)
