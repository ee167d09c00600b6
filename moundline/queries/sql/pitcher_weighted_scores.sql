SELECT * EXCLUDE (period) FROM pitcher_scores_by_period
