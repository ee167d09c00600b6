-- Each profile row's weight and rates as whole numbers.
SELECT period, batter, pitches_seen, (pitch_type_seen_pct * 100)::BIGINT AS weight,
    (whiff_rate * 1000)::BIGINT AS weighted_whiff_rate,
    (contact_rate * 1000)::BIGINT AS weighted_contact_rate,
    (avg_exit_velocity * 1000)::BIGINT AS weighted_avg_exit_velocity,
    (barrel_rate * 1000)::BIGINT AS weighted_barrel_rate
FROM batter_profiles_by_period
