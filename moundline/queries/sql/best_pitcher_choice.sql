SELECT *, row_number() OVER (
    PARTITION BY decision_id ORDER BY expected_woba NULLS LAST, pitcher)::INT AS rank
FROM (
    SELECT decision_id, pitcher, count(DISTINCT batter) AS batters,
        round_even(sum(weight * woba) / nullif(sum(weight) FILTER (woba IS NOT NULL), 0), 0) / 1000
            AS expected_woba
    FROM (
        SELECT DISTINCT decision_id, pitcher, batter FROM matchup_requests
        WHERE pitcher IS NOT NULL AND batter IS NOT NULL)
    LEFT JOIN (
        SELECT pitcher, pitch_type, pitch_name, (100 * pitch_type_percentage)::BIGINT AS weight
        FROM pitcher_profile_by_pitch_type) USING (pitcher)
    LEFT JOIN (
        SELECT batter, pitch_type, pitch_name, (1000 * woba_value_mean)::BIGINT AS woba
        FROM batter_pitch_type_stats) USING (batter, pitch_type, pitch_name)
    GROUP BY ALL)
