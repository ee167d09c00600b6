SELECT batter, formatted_name, batter_side, contact_quality_score, power_score, overall_woba,
    avg_exit_velocity, barrel_rate,
    median(contact_quality_score) OVER () AS median_contact,
    median(power_score) OVER () AS median_power,
    ['neither', 'contact_only', 'power_only', 'both'][1
        + (contact_quality_score >= median_contact)::INT
        + 2 * (power_score >= median_power)::INT] AS quadrant
FROM batter_overall_summary
WHERE total_pitches_seen >= 200
