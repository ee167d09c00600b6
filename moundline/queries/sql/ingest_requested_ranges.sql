SELECT range_id, start_dt, end_dt,
    CASE WHEN NOT usable THEN 'invalid' WHEN count(game_pk) = 0 THEN 'empty' ELSE 'saved' END
        AS status,
    count(game_pk) AS row_count
FROM (
    SELECT *, try_cast(start_dt AS DATE) AS first_day, try_cast(end_dt AS DATE) AS last_day,
        (first_day::VARCHAR = start_dt AND last_day::VARCHAR = end_dt AND first_day <= last_day
         AND length(start_dt || end_dt) = 20) IS TRUE AS usable
    FROM pull_ranges)
LEFT JOIN pitches ON usable AND game_date BETWEEN first_day AND last_day
GROUP BY range_id, start_dt, end_dt, usable
