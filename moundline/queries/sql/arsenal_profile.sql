SELECT *,
    100 * (COLUMNS('.*(rate|score|age)$') - min(COLUMNS('.*(rate|score|age)$')) OVER ())
        / nullif(max(COLUMNS('.*(rate|score|age)$')) OVER ()
                 - min(COLUMNS('.*(rate|score|age)$')) OVER (), 0) AS "\0_norm"
FROM arsenals
WHERE regexp_matches(
    player_name, (SELECT player_name FROM arsenals ORDER BY pitcher, player_name LIMIT 1), 'is')
