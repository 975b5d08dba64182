"""Structured Streaming jobs over the observation topic and the raw table."""
