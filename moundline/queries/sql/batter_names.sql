SELECT * FROM player_names SEMI JOIN plate_appearances USING (batter)
