SELECT season, pitch_type, count(*) AS total_pitches, count(DISTINCT pitcher) AS num_pitchers,
    round_even(100000 * count(*) / sum(count(*)) OVER (PARTITION BY season), 0) / 1000 AS usage_pct,
    round_even(avg((1000 * release_speed)::BIGINT), 0) / 1000 AS avg_velocity,
    round_even(avg(1000 * (is_called_strike OR is_whiff)::INT), 0) / 1000 AS csw_rate
FROM (SELECT year(game_date)::INT AS season, * FROM flagged_pitches WHERE pitch_type IS NOT NULL)
GROUP BY season, pitch_type
