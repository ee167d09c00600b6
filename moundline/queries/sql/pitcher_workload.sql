WITH daily AS (
    SELECT pitcher, game_date, count(*) AS pitch_count
    FROM unique_pitches WHERE pitcher IS NOT NULL GROUP BY ALL)
SELECT a.pitcher, a.game_date, a.pitch_count,
    min(nullif(a.game_date - b.game_date, 0))::INT AS days_since_last,
    (sum(b.pitch_count) FILTER (a.game_date - b.game_date < 7))::BIGINT AS pitches_7d,
    (sum(b.pitch_count) FILTER (a.game_date - b.game_date < 28))::BIGINT AS pitches_28d
FROM daily a JOIN daily b ON a.pitcher = b.pitcher AND b.game_date <= a.game_date
GROUP BY ALL
