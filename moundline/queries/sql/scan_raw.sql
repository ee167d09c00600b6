SELECT source, count(*) AS row_count, column_count, min(day) AS first_date, max(day) AS last_date
FROM (
    SELECT 'raw_' || year(game_date) AS source, 42 AS column_count, game_date AS day FROM pitches
    UNION ALL
    SELECT 'raw_recent', 43, game_date::DATE FROM pitches_recent)
GROUP BY source, column_count
