-- The latest message about each pitch.
SELECT * FROM pitch_feed
QUALIFY row_number() OVER (
    PARTITION BY game_pk, at_bat_number, pitch_number ORDER BY sent_at DESC, message_id DESC) = 1
