SELECT pitcher, player_name, pitch_type, pitch_name,
    csw_rate, stuff_score, command_score, pitch_type_percentage
FROM pitcher_profile_by_pitch_type
