SELECT batter, batter_side FROM batter_overall_stats WHERE batter_side IS NOT NULL
