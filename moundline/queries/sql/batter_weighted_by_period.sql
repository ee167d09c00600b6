SELECT period, batter, sum(pitches_seen)::BIGINT AS pitches_seen,
    CASE WHEN count(COLUMNS('weighted_.*')) = count(*) THEN
        round_even(sum(COLUMNS('weighted_.*') * weight) / nullif(sum(weight), 0), 0) / 1000
    END AS "\0"
FROM batter_rate_weights
GROUP BY period, batter
