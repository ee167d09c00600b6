SELECT row_number() OVER (ORDER BY game_pk, at_bat_number, pitch_number) AS position,
    game_pk, at_bat_number, pitch_number, game_date, pitcher, batter, pitch_type, description
FROM pitches
