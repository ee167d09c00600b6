-- with rows_before_each_season in place of period_rows
SELECT game_pk, at_bat_number, pitch_number, season, r.pitcher, r.batter, r.pitch_type,
    balls, strikes, release_speed, release_spin_rate, pfx_x, pfx_z, plate_x, plate_z,
    total_pitches, p.launch_speed_mean, stuff_score,
    pitches_seen, avg_exit_velocity, hard_contact_rate,
    launch_speed, launch_speed >= 95 AS is_hard_contact
FROM unique_pitches r
LEFT JOIN main_pitcher_profiles p
    ON p.pitcher = r.pitcher AND p.pitch_type = r.pitch_type AND p.period = season
LEFT JOIN main_batter_profiles b
    ON b.batter = r.batter AND b.pitch_type = r.pitch_type AND b.period = season
WHERE starts_with(description, 'hit_into_play') AND launch_speed IS NOT NULL
    AND r.pitcher IS NOT NULL AND r.batter IS NOT NULL AND r.pitch_type IS NOT NULL
