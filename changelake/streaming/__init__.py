"""Structured Streaming jobs over the change-message log."""
