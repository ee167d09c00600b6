SELECT game_pk, at_bat_number, pitch_number, is_hard_contact, is_power_contact, is_soft_contact
FROM plate_appearances
