-- One profile row per period, pitcher id and pitch code.
SELECT * FROM pitcher_profiles_by_period
QUALIFY row_number() OVER (PARTITION BY period, pitcher, pitch_type
                           ORDER BY total_pitches DESC, player_name, pitch_name) = 1
