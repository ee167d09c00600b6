SELECT * EXCLUDE (name_last, name_first, pitches_seen)
FROM batter_overall_stats
LEFT JOIN batter_names USING (batter)
LEFT JOIN batter_count_features USING (batter)
LEFT JOIN batter_vs_pitcher_handedness USING (batter)
LEFT JOIN batter_weighted_metrics USING (batter)
LEFT JOIN batter_scores USING (batter)
