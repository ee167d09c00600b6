SELECT game_pk, at_bat_number, pitch_number,
    count_state, is_ahead_count, is_behind_count, is_even_count
FROM flagged_pitches
