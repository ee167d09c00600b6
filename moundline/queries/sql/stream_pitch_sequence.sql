-- with current_messages in place of source_pitches
SELECT game_pk, at_bat_number, pitch_number, message_id, pitcher, batter, pitch_type, description,
    COLUMNS('^(in_zone|is_.*|count_state|runners_on|risp|high_leverage|prev_.*)$')
FROM pitch_level_enhanced
