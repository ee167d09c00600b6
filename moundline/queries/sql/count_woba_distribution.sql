WITH valued AS (
    SELECT count_state, woba, round(1000 * woba) AS whole,
        quantile_cont(round(1000 * woba), [0.25, 0.5, 0.75]) OVER (PARTITION BY count_state) AS q
    FROM (VALUES ('0-0'), ('2-0'), ('0-2'), ('3-1')) states(count_state)
    LEFT JOIN batter_count_stats ON count_state = balls || '-' || strikes),
fenced AS (
    SELECT *, whole BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM valued)
SELECT count_state, count(woba) AS batters,
    q[1] / 1000 AS q1, q[2] / 1000 AS median, q[3] / 1000 AS q3,
    min(woba) FILTER (inside) AS whisker_low, max(woba) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY count_state, q
