SELECT pitcher, player_name, pitch_type, pitch_name, csw_rate, command_score, stuff_score
FROM pitcher_profile_by_pitch_type
