"""Structured Streaming jobs over recorded topics."""
