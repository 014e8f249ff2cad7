"""Shared query plan helpers: checkpointing, skew-safe joins, ranking and connected components."""
