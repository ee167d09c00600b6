SELECT game_pk, at_bat_number, pitch_number, swung_at, swung_and_missed, made_contact
FROM plate_appearances
