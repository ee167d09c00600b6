WITH staged AS (
    SELECT game_pk, pitcher, pitch_type, (1000 * release_speed)::HUGEINT AS speed,
        ((row_number() OVER (PARTITION BY game_pk, pitcher ORDER BY at_bat_number, pitch_number)
          + 24) // 25)::INT AS stage
    FROM unique_pitches
    WHERE pitcher IS NOT NULL),
-- 26771144400 is divisible by every count from 1 to 25, which keeps the baseline whole.
baselines AS (
    SELECT game_pk, pitcher, pitch_type, sum(speed) * 26771144400 // count(speed) AS baseline
    FROM staged
    WHERE stage = 1 AND speed IS NOT NULL
    GROUP BY ALL)
SELECT pitcher, stage, count(*) AS pitch_count, count(DISTINCT game_pk) AS outings,
    round_even(avg(speed * 26771144400 - baseline) / 26771144400, 0) / 1000 + 0 AS velocity_change
FROM staged JOIN baselines USING (game_pk, pitcher, pitch_type)
WHERE speed IS NOT NULL
GROUP BY ALL
