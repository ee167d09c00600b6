SELECT search_id, pitcher, player_name, count(*) AS profile_rows,
    sum(total_pitches)::BIGINT AS total_pitches
FROM name_searches
JOIN pitcher_profile_by_pitch_type ON try(regexp_matches(player_name, pitcher_name, 'is'))
GROUP BY ALL
