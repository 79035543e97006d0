"""Structured Streaming jobs over delivery files as they land."""

__all__ = [
]
