SELECT request_id, r.pitcher, r.batter, r.pitch_type, total_pitches, pitch_type_percentage,
    p.release_speed_mean, stuff_score, command_score, p.woba_value_mean AS pitcher_woba,
    pitches_seen, whiff_rate, chase_rate, avg_exit_velocity, b.woba_value_mean AS batter_woba
FROM matchup_requests r
LEFT JOIN main_pitcher_profiles p ON p.pitcher = r.pitcher AND p.pitch_type = r.pitch_type
LEFT JOIN main_batter_profiles b ON b.batter = r.batter AND b.pitch_type = r.pitch_type
