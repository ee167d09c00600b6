SELECT * EXCLUDE (period) FROM batter_ratings_by_period WHERE total_pitches_seen >= 200
