"""Incremental ingest and continuously maintained marine results on Structured Streaming."""
