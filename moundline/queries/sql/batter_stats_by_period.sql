SELECT period, batter, count(pitch_type) AS total_pitches_seen,
    round_even(avg(woba_value), 0) / 1000 AS overall_woba,
    round_even(avg(estimated_woba_using_speedangle), 0) / 1000 AS overall_xwoba,
    round_even(avg(estimated_ba_using_speedangle), 0) / 1000 AS overall_xba,
    round_even(avg(launch_speed), 0) / 1000 AS avg_exit_velocity,
    round_even(stddev_samp(launch_speed), 0) / 1000 AS exit_velocity_std,
    round_even(avg(launch_angle), 0) / 1000 + 0 AS avg_launch_angle,
    round_even(stddev_samp(launch_angle), 0) / 1000 AS launch_angle_std,
    round_even(avg(COLUMNS('^is_(barrel|.*_contact)$')), 0) / 1000 AS "\1_rate",
    round_even(avg(swung_at), 0) / 1000 AS swing_rate,
    round_even(avg(is_whiff), 0) / 1000 AS overall_whiff_rate,
    round_even(avg(is_chase), 0) / 1000 AS chase_rate,
    round_even(avg(swung_at) FILTER (in_zone > 0), 0) / 1000 AS zone_swing_rate,
    round_even(avg(COLUMNS('^is_(.*_ball|line_drive|popup)$')), 0) / 1000 AS "\1_rate",
    round_even(avg(COLUMNS('^(risp|high_leverage)$')), 0) / 1000 AS "\1_rate",
    round_even(avg(COLUMNS('^is_(ahead_count|behind_count)$')), 0) / 1000 AS "\1_rate",
    round_even(avg(release_speed), 0) / 1000 AS avg_velocity_seen,
    round_even(avg(if(p_throws = 'L', 1000, 0)), 0) / 1000 AS pct_vs_lefties,
    any_value(stand ORDER BY game_pk, at_bat_number, pitch_number) AS batter_side
FROM period_rows
GROUP BY period, batter
