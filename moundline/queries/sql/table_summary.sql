SELECT 'pitch_level' AS table_name, count(*) AS row_count, 59 AS column_count,
    count(DISTINCT player_name) AS player_count
FROM pitches
UNION ALL
SELECT 'pitcher_by_pitch', count(*), 32, count(DISTINCT player_name)
FROM pitcher_profile_by_pitch_type
UNION ALL
SELECT 'pitcher_overall', count(*), 20, count(DISTINCT player_name) FROM pitcher_overall_summary
UNION ALL
SELECT 'batter_by_pitch', count(*), 41, count(DISTINCT formatted_name)
FROM batter_by_pitch_type_profiles
UNION ALL
SELECT 'batter_vs_handedness', count(*), 29, NULL FROM batter_vs_pitcher_handedness
UNION ALL
SELECT 'batter_overall', count(*), 100, count(DISTINCT formatted_name) FROM attach_batter_names
