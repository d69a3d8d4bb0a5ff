"""Structured Streaming jobs over dropped transaction files."""
