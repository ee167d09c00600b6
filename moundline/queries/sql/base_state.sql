SELECT game_pk, at_bat_number, pitch_number, runners_on, risp
FROM flagged_pitches
