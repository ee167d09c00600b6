-- Every pitch between two known players, with the batting flags.
SELECT *,
    events IS DISTINCT FROM 'walk' AS is_competitive_ab,
    launch_speed >= 95 AS is_hard_contact,
    launch_speed >= 95 AND launch_angle >= 15 AND launch_angle <= 35 AS is_power_contact,
    launch_speed > 0 AND launch_speed <= 80 AS is_soft_contact,
    launch_angle BETWEEN -90 AND 10 AS is_ground_ball,
    launch_angle BETWEEN 10 AND 25 AS is_line_drive,
    launch_angle > 25 AS is_fly_ball,
    launch_angle > 50 AS is_popup,
    (description IN ('swinging_strike', 'foul_tip', 'foul', 'hit_into_play')) IS TRUE AS swung_at,
    is_whiff AS swung_and_missed,
    (description IN ('foul_tip', 'foul', 'hit_into_play')) IS TRUE AS made_contact
FROM flagged_pitches
WHERE pitcher IS NOT NULL AND batter IS NOT NULL
