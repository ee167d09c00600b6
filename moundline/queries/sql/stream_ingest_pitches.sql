SELECT DISTINCT * FROM pitch_feed
