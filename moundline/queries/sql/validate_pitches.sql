WITH checked AS (
    SELECT year(game_date)::INT AS season,
        pitcher IS NULL OR batter IS NULL AS missing_player,
        batter IS NOT NULL AND batter NOT IN (SELECT key_mlbam FROM players) AS unknown_batter,
        pitch_type IS NULL OR pitch_name IS NULL AS missing_pitch_type,
        isnan(plate_x + plate_z + sz_bot + sz_top) IS NOT FALSE AS missing_location,
        list_contains(
            [*COLUMNS('^(release_|pfx_|plate_|sz_|launch_|estimated_|woba_|spin_)')], 'NaN'::DOUBLE)
            AS nan_value,
        (balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2) IS NOT TRUE AS bad_count,
        (sz_top <= sz_bot AND NOT isnan(sz_bot)) IS TRUE AS bad_zone,
        row_number() OVER (PARTITION BY game_pk, at_bat_number, pitch_number) > 1 AS repeated_row,
        pitch_number > 1 AND NOT EXISTS (
            SELECT 1 FROM pitches q
            WHERE q.game_pk = p.game_pk AND q.at_bat_number = p.at_bat_number
                AND q.pitch_number = p.pitch_number - 1) AS sequence_gap
    FROM pitches p)
SELECT season, rule, count(*) AS row_count, count(*) FILTER (broken) AS violations
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (season)) INTO NAME rule VALUE broken)
GROUP BY ALL
