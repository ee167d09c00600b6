SELECT * EXCLUDE (period) FROM pitcher_summaries_by_period
