SELECT batter, formatted_name, overall_woba, avg_exit_velocity, barrel_rate, chase_rate,
    contact_quality_score, discipline_score, power_score
FROM batter_overall_summary
ORDER BY batter
LIMIT 10
