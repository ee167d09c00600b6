SELECT game_pk, at_bat_number, pitch_number, is_barrel
FROM flagged_pitches
