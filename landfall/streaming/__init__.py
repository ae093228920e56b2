"""Structured Streaming jobs over the daily update lines."""
