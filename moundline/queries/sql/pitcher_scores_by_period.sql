SELECT period, pitcher, sum(total_pitches)::BIGINT AS total_pitches,
    CASE WHEN count(COLUMNS('usage_.*')) = count(*) THEN
        round_even(sum(COLUMNS('usage_.*') * weight) / nullif(sum(weight), 0), 0) / 1000 END AS "\0"
FROM (
    SELECT period, pitcher, total_pitches, (pitch_type_percentage * 100)::BIGINT AS weight,
        (csw_rate * 1000)::BIGINT AS usage_weighted_csw,
        (stuff_score * 1000)::BIGINT AS usage_weighted_stuff,
        (command_score * 1000)::BIGINT AS usage_weighted_command
    FROM pitcher_profiles_by_period)
GROUP BY period, pitcher
