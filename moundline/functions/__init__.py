"""Column expressions: flags, scores, exact rounding and aggregates."""
