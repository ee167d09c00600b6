WITH chosen AS (
    SELECT * FROM pitcher_profile_by_pitch_type SEMI JOIN top_pitchers USING (player_name)),
cells AS (
    SELECT player_name, unnest((SELECT list(DISTINCT pitch_name) FROM chosen)) AS pitch_name
    FROM top_pitchers)
SELECT player_name, pitch_name, coalesce(avg(release_speed_mean), 0) AS avg_velocity
FROM cells LEFT JOIN chosen USING (player_name, pitch_name)
GROUP BY ALL
