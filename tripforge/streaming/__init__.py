"""Structured Streaming jobs: bronze ingest and continuously maintained summaries."""
