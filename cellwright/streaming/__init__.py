"""Structured Streaming jobs that keep a table current as changes arrive."""
