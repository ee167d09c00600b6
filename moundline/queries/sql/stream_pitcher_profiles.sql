-- with current_messages in place of source_pitches
SELECT * FROM pitcher_profile_by_pitch_type
