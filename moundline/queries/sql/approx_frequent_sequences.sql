SELECT pitch_sequence, count(*) AS at_bats, (sum(count(*)) OVER ())::BIGINT AS total_at_bats
FROM (
    SELECT string_agg(pitch_type, '>' ORDER BY pitch_number) AS pitch_sequence
    FROM unique_pitches
    GROUP BY game_pk, at_bat_number
    HAVING list(pitch_number ORDER BY pitch_number) = generate_series(1, count(pitch_type))
        AND last(events ORDER BY pitch_number) IS NOT NULL)
GROUP BY pitch_sequence
QUALIFY 1000 * at_bats >= total_at_bats
