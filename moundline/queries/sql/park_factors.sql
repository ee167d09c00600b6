WITH results AS (SELECT * FROM unique_pitches WHERE events IS NOT NULL AND woba_value IS NOT NULL)
SELECT season, team, home_results, coalesce(road_results, 0) AS road_results, home_woba, road_woba,
    100 * home_woba / nullif(road_woba, 0) AS park_factor
FROM (
    SELECT season, home_team AS team, count(*) AS home_results, avg(woba_value) AS home_woba
    FROM results WHERE home_team IS NOT NULL GROUP BY ALL)
LEFT JOIN (
    SELECT season, away_team AS team, count(*) AS road_results, avg(woba_value) AS road_woba
    FROM results GROUP BY ALL) USING (season, team)
