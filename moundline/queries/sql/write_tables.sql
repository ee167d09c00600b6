SELECT 'pitch_level_enhanced' AS table_name, count(*) AS row_count, 59 AS column_count,
    count(*) AS pitch_total
FROM source_pitches
UNION ALL
SELECT 'pitcher_profile_by_pitch_type', count(*), 32, coalesce(sum(total_pitches), 0)::BIGINT
FROM pitcher_profile_by_pitch_type
UNION ALL
SELECT 'pitcher_overall_summary', count(*), 20, coalesce(sum(total_pitches), 0)::BIGINT
FROM pitcher_overall_summary
UNION ALL
SELECT 'batter_by_pitch_type_profiles', count(*), 41, coalesce(sum(pitches_seen), 0)::BIGINT
FROM batter_pitch_type_stats
UNION ALL
SELECT 'batter_vs_pitcher_handedness', count(DISTINCT batter), 29, count(pitch_type)
FROM plate_appearances WHERE p_throws IN ('L', 'R')
UNION ALL
SELECT 'batter_overall_summary', count(DISTINCT batter), 100, count(pitch_type)
FROM plate_appearances
