SELECT batter, total_pitches_seen, formatted_name
FROM batter_overall_stats LEFT JOIN batter_names USING (batter)
