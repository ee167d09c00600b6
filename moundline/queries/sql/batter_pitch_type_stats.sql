SELECT * EXCLUDE (period) FROM batter_type_stats_by_period
