SELECT pairs.*, avg_velocity, usage_weighted_stuff, usage_weighted_command,
    weighted_contact_rate, discipline_score, chase_rate,
    avg_velocity * (1 - weighted_contact_rate) AS velocity_vs_contact,
    usage_weighted_stuff * (1 - discipline_score) AS stuff_vs_discipline,
    usage_weighted_command * chase_rate AS command_vs_chase
FROM meetings pairs
LEFT JOIN main_pitcher_summaries USING (pitcher)
LEFT JOIN batter_ratings_by_period USING (batter)
