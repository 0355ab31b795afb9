"""Structured Streaming jobs over the reading topic."""
