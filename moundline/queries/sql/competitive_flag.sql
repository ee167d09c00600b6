SELECT game_pk, at_bat_number, pitch_number, is_competitive_ab
FROM plate_appearances
