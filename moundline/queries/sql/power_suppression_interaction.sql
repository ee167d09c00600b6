SELECT pitcher, batter, meetings, allowed / 1000 + 0 AS power_allowed,
    (1000 - allowed) / 1000 AS power_suppression, power_score,
    power_suppression * power_score AS suppression_vs_power
FROM meetings pairs
JOIN batter_scores USING (batter)
JOIN (
    SELECT pitcher, round_even((75 * round_even(avg(is_power_contact), 0)
        + 45 * round_even(avg(is_fly_ball), 0) + round_even(avg(launch_angle), 0)) / 150, 0)
        AS allowed
    FROM exact_appearances
    GROUP BY pitcher) USING (pitcher)
