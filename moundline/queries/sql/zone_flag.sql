SELECT game_pk, at_bat_number, pitch_number, in_zone
FROM flagged_pitches
