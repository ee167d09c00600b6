SELECT stats.*, formatted_name,
    round_even(10000 * pitches_seen / sum(pitches_seen) OVER (PARTITION BY period, batter), 0)
        / 100 AS pitch_type_seen_pct,
    (1 - is_whiff_mean::DECIMAL)::DOUBLE AS contact_rate,
    swung_at_mean AS swing_rate, is_whiff_mean AS whiff_rate, is_chase_mean AS chase_rate,
    is_barrel_mean AS barrel_rate, is_hard_contact_mean AS hard_contact_rate,
    round_even((10 * launch_speed_mean::DECIMAL)::DOUBLE, 0) / 10 AS avg_exit_velocity,
    round_even((10 * launch_angle_mean::DECIMAL)::DOUBLE, 0) / 10 + 0 AS avg_launch_angle
FROM batter_type_stats_by_period stats
LEFT JOIN batter_names USING (batter)
