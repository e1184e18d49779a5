"""Structured Streaming versions of the calendar and price-scoring jobs."""
