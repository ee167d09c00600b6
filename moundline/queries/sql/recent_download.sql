-- The latest download with its days as dates and NaN as null in its own two columns.
SELECT * REPLACE (
    game_date::DATE AS game_date,
    if(isnan(bat_speed), NULL, bat_speed) AS bat_speed,
    if(isnan(swing_length), NULL, swing_length) AS swing_length)
FROM pitches_recent
