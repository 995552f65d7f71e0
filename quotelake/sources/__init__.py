"""Data sources and sinks: stored tables, text formats and append-only directories."""
