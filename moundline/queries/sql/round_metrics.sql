SELECT batter, pitch_type, pitch_name,
    round_even((100 * COLUMNS('^(.*_rate|avg_.*)$')::DECIMAL)::DOUBLE, 0) / 100 + 0 AS "\0"
FROM batter_pitch_type_rates
