"""Structured Streaming jobs for change-driven tables."""
