SELECT game_pk, at_bat_number, pitch_number, prev_pitch_type, prev_pitch_result, prev_strike
FROM pitch_level_enhanced
