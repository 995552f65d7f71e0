"""Structured Streaming jobs that keep a store up to date with exactly-once semantics."""
