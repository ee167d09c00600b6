SELECT batter, formatted_name, batter_side, chase_rate, zone_swing_rate, overall_woba,
    overall_whiff_rate, discipline_score,
    median(chase_rate) OVER () AS median_chase_rate,
    median(zone_swing_rate) OVER () AS median_zone_swing_rate
FROM batter_overall_summary
WHERE total_pitches_seen >= 200
