SELECT * EXCLUDE (period) FROM batter_stats_by_period
