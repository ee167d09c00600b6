SELECT * EXCLUDE (period) FROM pitcher_profiles_by_period
