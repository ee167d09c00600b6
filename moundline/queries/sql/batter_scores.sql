SELECT batter, contact_quality_score, discipline_score, power_score FROM batter_ratings_by_period
