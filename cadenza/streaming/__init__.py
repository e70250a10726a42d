"""Structured Streaming jobs: running totals kept in Spark's state store."""

__all__ = [
]
