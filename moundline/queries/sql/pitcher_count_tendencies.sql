SELECT pitcher, balls, strikes, pitch_type, count(*) AS total_pitches,
    round_even(1000 * count(*) / sum(count(*)) OVER (PARTITION BY pitcher, balls, strikes), 0)
        / 1000 AS usage_share,
    round_even(avg(1000 * in_zone::INT), 0) / 1000 AS zone_rate,
    round_even(avg(1000 * is_whiff::INT), 0) / 1000 AS whiff_rate,
    round_even(avg((1000 * release_speed)::BIGINT), 0) / 1000 AS avg_velocity
FROM flagged_pitches
WHERE pitcher IS NOT NULL AND pitch_type IS NOT NULL
    AND balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2
GROUP BY pitcher, balls, strikes, pitch_type
