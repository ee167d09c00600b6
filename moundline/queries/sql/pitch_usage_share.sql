SELECT pitcher, player_name, pitch_type, pitch_name, total_pitches, pitch_type_percentage
FROM pitcher_profile_by_pitch_type
