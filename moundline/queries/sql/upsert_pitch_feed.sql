SELECT DISTINCT *, NULL::BIGINT AS message_id, 'archive' AS origin
FROM pitches ANTI JOIN pitch_feed USING (game_pk, at_bat_number, pitch_number)
UNION ALL BY NAME
SELECT * EXCLUDE (sent_at), 'updated' AS origin
FROM current_messages SEMI JOIN pitches USING (game_pk, at_bat_number, pitch_number)
UNION ALL BY NAME
SELECT * EXCLUDE (sent_at), 'inserted' AS origin
FROM current_messages ANTI JOIN pitches USING (game_pk, at_bat_number, pitch_number)
