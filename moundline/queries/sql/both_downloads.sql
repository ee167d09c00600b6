SELECT * FROM pitches UNION ALL BY NAME SELECT * FROM recent_download
