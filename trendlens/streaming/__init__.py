"""Structured Streaming versions of the cleaning and scoring jobs."""
