SELECT *,
    round_even(10000 * total_pitches / sum(total_pitches) OVER (PARTITION BY period, pitcher), 0)
        / 100 AS pitch_type_percentage,
    (is_called_strike_mean::DECIMAL + is_whiff_mean::DECIMAL)::DOUBLE AS csw_rate,
    round_even((600 * in_zone_mean::DECIMAL + 400 * is_called_strike_mean::DECIMAL)::DOUBLE, 0)
        / 1000 AS command_score,
    round_even((700 * is_whiff_mean::DECIMAL + 3 * release_speed_mean::DECIMAL)::DOUBLE, 0)
        / 1000 AS stuff_score
FROM (
    SELECT period, pitcher, player_name, pitch_type, pitch_name, count(*) AS total_pitches,
        round_even(avg(release_speed), 0) / 1000 AS release_speed_mean,
        round_even(stddev_samp(release_speed), 0) / 1000 AS release_speed_std,
        round_even(avg(release_spin_rate), 0) / 1000 AS release_spin_rate_mean,
        round_even(stddev_samp(release_spin_rate), 0) / 1000 AS release_spin_rate_std,
        round_even(avg(COLUMNS('^(pfx_.|plate_x)$')), 0) / 1000 + 0 AS "\0_mean",
        round_even(stddev_samp(plate_x), 0) / 1000 AS plate_x_std,
        round_even(avg(plate_z), 0) / 1000 + 0 AS plate_z_mean,
        round_even(stddev_samp(plate_z), 0) / 1000 AS plate_z_std,
        round_even(avg(COLUMNS('^(in_zone|is_whiff|is_called_strike|is_chase)$')), 0) / 1000
            AS "\0_mean",
        round_even(avg(COLUMNS('^(launch_.*|estimated_woba.*|woba_value)$')), 0) / 1000 + 0
            AS "\0_mean",
        round_even(avg(COLUMNS('^(is_barrel|is_ahead.*|is_behind.*|risp|high_leverage)$')), 0)
            / 1000 AS "\0_mean"
    FROM period_rows
    WHERE player_name IS NOT NULL AND pitch_type IS NOT NULL AND pitch_name IS NOT NULL
    GROUP BY ALL)
