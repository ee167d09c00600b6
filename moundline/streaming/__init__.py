"""Structured Streaming jobs over the live pitch feed and matchup requests."""
