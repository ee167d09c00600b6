WITH span AS (
    SELECT max(first_day) AS first_day, min(last_day) AS last_day
    FROM (SELECT min(game_date) AS first_day, max(game_date) AS last_day FROM pitches
          UNION ALL SELECT min(game_date), max(game_date) FROM recent_download)
    HAVING count(first_day) = 2),
versions AS (
    SELECT * EXCLUDE (spin_axis, bat_speed, swing_length)
    FROM (SELECT true AS is_old, * FROM pitches
          UNION ALL BY NAME SELECT false AS is_old, * FROM recent_download)
    SEMI JOIN span ON game_date BETWEEN first_day AND last_day),
texts AS (
    SELECT is_old, game_pk, at_bat_number, pitch_number,
        coalesce(nullif('=' || COLUMNS(* EXCLUDE (is_old, game_pk, at_bat_number, pitch_number)),
                        '=nan'), '').regexp_replace('^=-0\.0$', '=0.0') AS "\0"
    FROM versions),
fields AS (
    SELECT game_pk, at_bat_number, pitch_number, field, count(DISTINCT content) > 1 AS differs,
        count(*) FILTER (is_old) AS old_copies, count(*) FILTER (NOT is_old) AS new_copies
    FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (is_old, game_pk, at_bat_number, pitch_number))
          INTO NAME field VALUE content)
    GROUP BY ALL)
SELECT game_pk, at_bat_number, pitch_number, old_copies,
    CASE WHEN new_copies = 0 THEN 'only_old' WHEN old_copies = 0 THEN 'only_new'
         WHEN bool_or(differs) THEN 'changed' ELSE 'same' END AS status,
    string_agg(field, ',' ORDER BY field) FILTER (differs) AS changed_columns
FROM fields
GROUP BY game_pk, at_bat_number, pitch_number, old_copies, new_copies
