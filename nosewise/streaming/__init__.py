"""Structured Streaming jobs: incremental cleaning, upserts and page extraction."""
