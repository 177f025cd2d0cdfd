"""Structured Streaming jobs over the fetch streams."""
