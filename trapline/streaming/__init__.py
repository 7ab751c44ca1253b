"""Structured Streaming jobs that handle late data and process each row exactly once across restarts."""
