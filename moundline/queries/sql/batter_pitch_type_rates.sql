SELECT batter, pitch_type, pitch_name, contact_rate, swing_rate, whiff_rate, chase_rate,
    barrel_rate, hard_contact_rate, avg_exit_velocity, avg_launch_angle
FROM batter_by_pitch_type_profiles
