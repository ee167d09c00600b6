SELECT overall.*, usage_weighted_csw, usage_weighted_stuff, usage_weighted_command
FROM (
    SELECT period, pitcher, player_name,
        count(pitch_type) AS total_pitches,
        count(DISTINCT pitch_name) AS repertoire_size,
        round_even(avg(is_whiff), 0) / 1000 AS overall_whiff_rate,
        round_even(avg(is_strike), 0) / 1000 AS overall_strike_rate,
        round_even(avg(in_zone), 0) / 1000 AS overall_zone_rate,
        round_even(avg(woba_value), 0) / 1000 AS overall_woba_against,
        round_even(avg(launch_speed), 0) / 1000 AS avg_launch_speed_against,
        round_even(avg(estimated_woba_using_speedangle), 0) / 1000 AS overall_xwoba_against,
        round_even(avg(is_barrel), 0) / 1000 AS barrel_rate_against,
        round_even(avg(release_speed), 0) / 1000 AS avg_velocity,
        round_even(avg(is_ahead_count), 0) / 1000 AS pct_ahead_in_count,
        round_even(avg(is_behind_count), 0) / 1000 AS pct_behind_in_count,
        round_even(avg(risp), 0) / 1000 AS pct_risp,
        round_even(avg(high_leverage), 0) / 1000 AS pct_high_leverage,
        round_even(avg(if(stand = 'L', 1000, 0)), 0) / 1000 AS pct_vs_lefties
    FROM period_rows
    WHERE player_name IS NOT NULL
    GROUP BY ALL) overall
LEFT JOIN pitcher_scores_by_period USING (period, pitcher)
