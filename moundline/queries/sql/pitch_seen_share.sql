SELECT batter, pitch_type, pitch_name, pitches_seen, pitch_type_seen_pct
FROM batter_by_pitch_type_profiles
