SELECT * EXCLUDE (period) FROM batter_weighted_by_period
