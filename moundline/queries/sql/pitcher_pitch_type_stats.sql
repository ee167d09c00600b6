SELECT * EXCLUDE (pitch_type_percentage, csw_rate, command_score, stuff_score)
FROM pitcher_profile_by_pitch_type
