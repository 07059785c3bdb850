"""Structured Streaming jobs: live counts, deduplication and warehouse loading."""
