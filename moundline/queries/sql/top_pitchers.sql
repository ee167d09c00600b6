SELECT row_number() OVER (ORDER BY sum(p.total_pitches) DESC, player_name)::INT AS rank,
    player_name, sum(p.total_pitches)::BIGINT AS total_pitches
FROM pitcher_profile_by_pitch_type p
GROUP BY player_name
QUALIFY rank <= 20
