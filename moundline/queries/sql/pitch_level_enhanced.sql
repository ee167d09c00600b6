SELECT *,
    lag(pitch_type) OVER at_bat AS prev_pitch_type,
    lag(description) OVER at_bat AS prev_pitch_result,
    lag(is_strike) OVER at_bat AS prev_strike
FROM flagged_pitches
WINDOW at_bat AS (PARTITION BY game_pk, at_bat_number ORDER BY pitch_number)
