"""Structured Streaming jobs: rating-log ingest and request answering, exactly once."""
