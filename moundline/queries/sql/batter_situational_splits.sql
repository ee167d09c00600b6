SELECT batter, situation, count(*) AS appearances,
    round_even(avg(woba_value), 0) / 1000 AS woba,
    round_even(avg(launch_speed), 0) / 1000 AS avg_exit_velocity,
    round_even(avg(is_whiff), 0) / 1000 AS whiff_rate,
    round_even(avg(is_chase), 0) / 1000 AS chase_rate
FROM (
    SELECT 'all' AS situation, * FROM exact_appearances
    UNION ALL SELECT 'bases_empty', * FROM exact_appearances WHERE runners_on = 0
    UNION ALL SELECT 'risp', * FROM exact_appearances WHERE risp > 0
    UNION ALL SELECT 'high_leverage', * FROM exact_appearances WHERE high_leverage > 0)
GROUP BY ALL
