-- with windows_and_recent_download in place of source_pitches
SELECT * REPLACE (if(table_name = 'pitch_level_enhanced', 61, column_count) AS column_count)
FROM write_tables
