SELECT period, batter, pitch_type, pitch_name, count(*) AS pitches_seen,
    round_even(avg(COLUMNS('^(swung_.*|made_contact)$')), 0) / 1000 AS "\0_mean",
    round_even(avg(COLUMNS('^is_(whiff|contact|chase)$')), 0) / 1000 AS "\0_mean",
    round_even(avg(swung_at) FILTER (in_zone > 0), 0) / 1000 AS zone_swing_rate,
    round_even(avg(launch_speed), 0) / 1000 AS launch_speed_mean,
    round_even(stddev_samp(launch_speed), 0) / 1000 AS launch_speed_std,
    round_even(avg(launch_angle), 0) / 1000 + 0 AS launch_angle_mean,
    round_even(stddev_samp(launch_angle), 0) / 1000 AS launch_angle_std,
    round_even(avg(COLUMNS('^is_(barrel|.*_contact|.*_ball|line_drive|popup)$')), 0) / 1000
        AS "\0_mean",
    round_even(avg(COLUMNS('^(estimated_.*|woba_value)$')), 0) / 1000 AS "\0_mean",
    round_even(avg(COLUMNS('^(is_ahead.*|is_behind.*|risp|high_leverage)$')), 0) / 1000
        AS "\0_mean",
    round_even(avg(release_speed), 0) / 1000 AS release_speed_mean
FROM period_rows
WHERE pitch_type IS NOT NULL AND pitch_name IS NOT NULL
GROUP BY ALL
