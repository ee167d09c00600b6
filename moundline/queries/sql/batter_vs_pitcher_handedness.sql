SELECT batter, l.pitches_faced AS pitches_faced_L, r.pitches_faced AS pitches_faced_R,
    l.woba_value AS woba_value_L, r.woba_value AS woba_value_R,
    l.estimated_woba_using_speedangle AS estimated_woba_using_speedangle_L,
    r.estimated_woba_using_speedangle AS estimated_woba_using_speedangle_R,
    l.launch_speed AS launch_speed_L, r.launch_speed AS launch_speed_R,
    l.launch_angle AS launch_angle_L, r.launch_angle AS launch_angle_R,
    l.is_barrel AS is_barrel_L, r.is_barrel AS is_barrel_R,
    l.is_hard_contact AS is_hard_contact_L, r.is_hard_contact AS is_hard_contact_R,
    l.is_power_contact AS is_power_contact_L, r.is_power_contact AS is_power_contact_R,
    l.swung_at AS swung_at_L, r.swung_at AS swung_at_R,
    l.is_whiff AS is_whiff_L, r.is_whiff AS is_whiff_R,
    l.is_chase AS is_chase_L, r.is_chase AS is_chase_R,
    l.is_ground_ball AS is_ground_ball_L, r.is_ground_ball AS is_ground_ball_R,
    l.is_line_drive AS is_line_drive_L, r.is_line_drive AS is_line_drive_R,
    l.is_fly_ball AS is_fly_ball_L, r.is_fly_ball AS is_fly_ball_R
FROM (SELECT * FROM batter_hand_stats WHERE p_throws = 'L') l
FULL JOIN (SELECT * FROM batter_hand_stats WHERE p_throws = 'R') r USING (batter)
