SELECT game_pk, at_bat_number, pitch_number, high_leverage
FROM flagged_pitches
