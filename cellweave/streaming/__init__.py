"""Structured Streaming versions of the load and of the current-state reads."""
