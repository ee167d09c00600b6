-- Each pitch key once, with its season.
SELECT DISTINCT ON (game_pk, at_bat_number, pitch_number) *, year(game_date)::INT AS season
FROM clean_pitches
