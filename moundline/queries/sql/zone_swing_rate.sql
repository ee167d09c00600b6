SELECT batter, zone_swing_rate FROM batter_overall_stats
