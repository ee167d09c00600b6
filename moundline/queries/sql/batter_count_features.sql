SELECT batter,
    COLUMNS('^(._.)_woba$') AS "woba_\1",
    COLUMNS('^(._.)_swing$') AS "swing_rate_\1",
    COLUMNS('^(._.)_whiff$') AS "whiff_rate_\1"
FROM (
    SELECT batter, balls || '_' || strikes AS state, woba, swing_rate, whiff_rate
    FROM batter_count_stats
    WHERE balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2)
PIVOT (max(woba) AS woba, max(swing_rate) AS swing, max(whiff_rate) AS whiff FOR state IN
    ('0_0', '0_1', '0_2', '1_0', '1_1', '1_2', '2_0', '2_1', '2_2', '3_0', '3_1', '3_2'))
