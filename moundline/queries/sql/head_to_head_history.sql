SELECT pitcher, batter, count(*) AS pitch_count, count(DISTINCT game_pk) AS games,
    count(events) AS results,
    count(*) FILTER (events IN ('single', 'double', 'triple', 'home_run')) AS hits,
    count(*) FILTER (events = 'home_run') AS home_runs,
    count(*) FILTER (events IN ('strikeout', 'strikeout_double_play')) AS strikeouts,
    count(*) FILTER (events = 'walk') AS walks,
    min(game_date) AS first_date, max(game_date) AS last_date,
    round_even(avg((1000 * woba_value)::BIGINT) FILTER (events IS NOT NULL), 0) / 1000 AS woba
FROM unique_pitches
WHERE pitcher IS NOT NULL AND batter IS NOT NULL
GROUP BY ALL
