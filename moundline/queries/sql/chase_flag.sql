SELECT game_pk, at_bat_number, pitch_number, is_chase
FROM flagged_pitches
