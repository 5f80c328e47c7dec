"""Reusable DataFrame operators: dedupe, ranking, upserts, merges, versioned tables."""
