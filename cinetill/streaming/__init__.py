"""Structured Streaming queries that update stored tables with exactly-once semantics."""
