SELECT pitcher, l.total_pitches AS total_pitches_L, r.total_pitches AS total_pitches_R,
    l.woba_value AS woba_value_L, r.woba_value AS woba_value_R,
    l.estimated_woba_using_speedangle AS estimated_woba_using_speedangle_L,
    r.estimated_woba_using_speedangle AS estimated_woba_using_speedangle_R,
    l.launch_speed AS launch_speed_L, r.launch_speed AS launch_speed_R,
    l.is_barrel AS is_barrel_L, r.is_barrel AS is_barrel_R,
    l.is_whiff AS is_whiff_L, r.is_whiff AS is_whiff_R,
    l.is_chase AS is_chase_L, r.is_chase AS is_chase_R
FROM (SELECT * FROM pitcher_side_stats WHERE stand = 'L') l
FULL JOIN (SELECT * FROM pitcher_side_stats WHERE stand = 'R') r USING (pitcher)
