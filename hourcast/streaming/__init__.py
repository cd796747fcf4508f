"""Structured Streaming versions of the hourly pickup counts."""
