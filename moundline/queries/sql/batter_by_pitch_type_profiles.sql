SELECT * EXCLUDE (period) FROM batter_profiles_by_period
