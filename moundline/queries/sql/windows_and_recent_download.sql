SELECT * FROM pitches SEMI JOIN season_windows ON game_date BETWEEN start_dt AND end_dt
UNION ALL BY NAME
SELECT * FROM recent_download
