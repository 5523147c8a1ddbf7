"""Structured Streaming jobs: the review ingest and windowed stream counts."""
