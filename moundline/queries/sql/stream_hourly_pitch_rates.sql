SELECT pitcher, to_timestamp(epoch_us(sent_at) // 3600000000 * 3600) AS hour_start,
    count(*) AS messages, count(*) FILTER (description = 'swinging_strike') AS whiffs,
    avg(release_speed) FILTER (NOT isnan(release_speed)) AS avg_velocity,
    max(release_speed) FILTER (NOT isnan(release_speed)) AS max_velocity
FROM stream_ingest_pitches
WHERE pitcher IS NOT NULL
    AND epoch_us(sent_at) // 86400000000 - (game_date - DATE '1970-01-01') IN (0, 1)
GROUP BY ALL
