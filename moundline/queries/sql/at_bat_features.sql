-- with rows_before_each_season in place of period_rows
SELECT game_pk, at_bat_number, pitch_number, season, r.pitcher, r.batter,
    total_pitches, avg_velocity, p.overall_whiff_rate, overall_zone_rate, overall_woba_against,
    usage_weighted_stuff, usage_weighted_command, total_pitches_seen, overall_woba,
    weighted_contact_rate, chase_rate, contact_quality_score, discipline_score, power_score,
    avg_velocity * (1 - weighted_contact_rate) AS velocity_vs_contact,
    usage_weighted_stuff * (1 - discipline_score) AS stuff_vs_discipline,
    usage_weighted_command * chase_rate AS command_vs_chase,
    stand = p_throws AS same_hand, inning,
    list_count([on_1b, on_2b, on_3b])::INT AS runners_on,
    coalesce(on_2b, on_3b) IS NOT NULL AS risp,
    events IN ('single', 'double', 'triple', 'home_run') AS is_hit,
    events IN ('strikeout', 'strikeout_double_play') AS is_strikeout,
    events = 'walk' AS is_walk
FROM unique_pitches r
LEFT JOIN main_pitcher_summaries p ON p.pitcher = r.pitcher AND p.period = season
LEFT JOIN batter_ratings_by_period b ON b.batter = r.batter AND b.period = season
WHERE events IS NOT NULL AND r.pitcher IS NOT NULL AND r.batter IS NOT NULL
