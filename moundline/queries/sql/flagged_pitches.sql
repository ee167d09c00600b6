-- Every pitch with the features that depend on that pitch alone.
SELECT *,
    abs(plate_x) <= 0.83::DOUBLE AND plate_z >= sz_bot AND plate_z <= sz_top AS in_zone,
    (description IN ('called_strike', 'swinging_strike', 'foul')) IS TRUE AS is_strike,
    (description = 'swinging_strike') IS TRUE AS is_whiff,
    (description IN ('hit_into_play', 'hit_into_play_no_out', 'foul', 'foul_tip')) IS TRUE
        AS is_contact,
    (description = 'called_strike') IS TRUE AS is_called_strike,
    NOT in_zone AND (description IN
        ('swinging_strike', 'foul', 'hit_into_play', 'hit_into_play_no_out')) IS TRUE AS is_chase,
    launch_speed >= 98 AND launch_angle >= 26 AND launch_angle <= 30 AS is_barrel,
    balls || '-' || strikes AS count_state,
    strikes > balls AS is_ahead_count,
    balls > strikes AS is_behind_count,
    balls = strikes AS is_even_count,
    list_count([on_1b, on_2b, on_3b])::INT AS runners_on,
    coalesce(on_2b, on_3b) IS NOT NULL AS risp,
    inning >= 7 AND runners_on > 0 AND abs(post_home_score - post_away_score) <= 3 AS high_leverage
FROM clean_pitches
