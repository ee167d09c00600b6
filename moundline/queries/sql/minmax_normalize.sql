SELECT *,
    100 * (COLUMNS('.*(rate|score|age)$') - min(COLUMNS('.*(rate|score|age)$')) OVER own)
        / nullif(max(COLUMNS('.*(rate|score|age)$')) OVER own
                 - min(COLUMNS('.*(rate|score|age)$')) OVER own, 0) AS "\0_norm"
FROM arsenals
WINDOW own AS (PARTITION BY pitcher)
