SELECT game_pk, at_bat_number, pitch_number, is_strike, is_whiff, is_contact, is_called_strike
FROM flagged_pitches
