-- One profile row per period, batter and pitch code.
SELECT * FROM batter_profiles_by_period
QUALIFY row_number() OVER (
    PARTITION BY period, batter, pitch_type ORDER BY pitches_seen DESC, pitch_name) = 1
