SELECT search_id, pitcher, player_name, total_pitches, avg_velocity, usage_weighted_stuff,
    usage_weighted_command, overall_woba_against, batter, formatted_name, total_pitches_seen,
    overall_woba, weighted_contact_rate, chase_rate, discipline_score, power_score
FROM name_searches
JOIN pitcher_overall_summary ON try(regexp_matches(player_name, pitcher_name, 's'))
JOIN batter_overall_summary ON try(regexp_matches(formatted_name, batter_name, 's'))
