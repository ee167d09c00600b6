WITH points AS (
    SELECT 'pitcher' AS role, pitcher AS player_id, player_name,
        pct_high_leverage AS leverage_rate, overall_woba_against AS woba
    FROM pitcher_overall_summary
    UNION ALL
    SELECT 'batter', batter, NULL, high_leverage_rate, overall_woba FROM batter_overall_stats),
fits AS (
    SELECT role, regr_slope(coalesce(woba, 0), coalesce(leverage_rate, 0)) AS slope,
        regr_intercept(coalesce(woba, 0), coalesce(leverage_rate, 0)) AS intercept
    FROM points
    GROUP BY role
    HAVING count(DISTINCT coalesce(leverage_rate, 0)) > 1)
SELECT *, intercept + slope * leverage_rate AS fitted_woba FROM points LEFT JOIN fits USING (role)
