-- with paired_pitches in place of plate_appearances
SELECT * FROM pitcher_profile_by_pitch_type
