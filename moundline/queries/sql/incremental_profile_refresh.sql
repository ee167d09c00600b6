-- with both_downloads in place of source_pitches
SELECT * FROM batter_by_pitch_type_profiles
