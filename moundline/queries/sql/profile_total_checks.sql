SELECT role, player_id, count(pitch_type) AS overall_total,
    count(pitch_type || pitch_name) AS by_type_total,
    overall_total - by_type_total AS difference, difference = 0 AS consistent
FROM (
    SELECT 'pitcher' AS role, pitcher AS player_id, pitch_type, pitch_name
    FROM plate_appearances WHERE player_name IS NOT NULL
    UNION ALL
    SELECT 'batter', batter, pitch_type, pitch_name FROM plate_appearances)
GROUP BY role, player_id
