SELECT batter, balls, strikes, count(pitch_type) AS pitches_seen,
    round_even(avg(woba_value), 0) / 1000 AS woba,
    round_even(avg(launch_speed), 0) / 1000 AS avg_exit_velocity,
    round_even(avg(swung_at), 0) / 1000 AS swing_rate,
    round_even(avg(is_whiff), 0) / 1000 AS whiff_rate,
    round_even(avg(is_chase), 0) / 1000 AS chase_rate,
    round_even(avg(in_zone), 0) / 1000 AS zone_rate_seen
FROM exact_appearances
WHERE balls IS NOT NULL AND strikes IS NOT NULL
GROUP BY ALL
