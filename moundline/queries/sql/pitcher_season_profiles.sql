-- with rows_of_each_season in place of period_rows
SELECT now.period AS season, now.* EXCLUDE (period),
    (now.avg_velocity::DECIMAL - prior.avg_velocity::DECIMAL)::DOUBLE AS velocity_change,
    (now.usage_weighted_stuff::DECIMAL - prior.usage_weighted_stuff::DECIMAL)::DOUBLE
        AS stuff_change
FROM pitcher_summaries_by_period now
LEFT JOIN main_pitcher_summaries prior
    ON prior.pitcher = now.pitcher AND prior.period = now.period - 1
