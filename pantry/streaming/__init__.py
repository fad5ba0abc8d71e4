"""Structured Streaming jobs that keep cleaned and aggregated tables current."""
