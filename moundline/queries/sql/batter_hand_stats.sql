SELECT batter, p_throws, count(pitch_type) AS pitches_faced,
    round_even(avg(woba_value), 0) / 1000 AS woba_value,
    round_even(avg(estimated_woba_using_speedangle), 0) / 1000 AS estimated_woba_using_speedangle,
    round_even(avg(COLUMNS('^(launch_.*|is_barrel|is_hard.*|is_power.*)$')), 0) / 1000 + 0 AS "\0",
    round_even(avg(swung_at), 0) / 1000 AS swung_at,
    round_even(avg(COLUMNS('^is_(whiff|chase|.*_ball|line_drive)$')), 0) / 1000 AS "\0"
FROM exact_appearances
WHERE p_throws IS NOT NULL
GROUP BY batter, p_throws
