"""Structured Streaming jobs over arriving record files."""
