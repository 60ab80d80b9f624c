"""Structured Streaming jobs: scoring a stream of customer records."""
