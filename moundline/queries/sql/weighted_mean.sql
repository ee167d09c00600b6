SELECT batter, sum(pitches_seen)::BIGINT AS pitches_seen,
    round_even(sum(COLUMNS('weighted_.*') * weight)
        / nullif(sum(if(COLUMNS('weighted_.*') IS NULL, 0, weight)), 0), 0) / 1000 AS "\0"
FROM batter_rate_weights
GROUP BY batter
