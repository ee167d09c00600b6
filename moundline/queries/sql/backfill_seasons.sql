SELECT start_dt, end_dt, count(game_pk) AS row_count, count(DISTINCT game_pk) AS games,
    min(game_date) AS first_date, max(game_date) AS last_date
FROM season_windows LEFT JOIN pitches ON game_date BETWEEN start_dt AND end_dt
GROUP BY ALL
