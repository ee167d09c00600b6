SELECT game_pk, at_bat_number, pitch_number, is_ground_ball, is_line_drive, is_fly_ball, is_popup
FROM plate_appearances
