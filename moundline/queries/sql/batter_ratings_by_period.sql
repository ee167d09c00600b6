SELECT stats.* EXCLUDE (batter_side), weighted.* EXCLUDE (period, batter, pitches_seen),
    round_even((400 * hard_contact_rate::DECIMAL + 400 * barrel_rate::DECIMAL
                + 2 * avg_exit_velocity::DECIMAL)::DOUBLE, 0) / 1000 AS contact_quality_score,
    round_even((600 * (1 - chase_rate::DECIMAL) + 400 * zone_swing_rate::DECIMAL)::DOUBLE, 0)
        / 1000 AS discipline_score,
    round_even((1500 * power_contact_rate::DECIMAL + 900 * fly_ball_rate::DECIMAL
                + 20 * avg_launch_angle::DECIMAL)::DOUBLE / 3, 0) / 1000 + 0 AS power_score
FROM batter_stats_by_period stats
LEFT JOIN batter_weighted_by_period weighted
    ON weighted.period = stats.period AND weighted.batter = stats.batter
