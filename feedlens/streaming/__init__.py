"""Structured Streaming jobs over post records and search hits."""
