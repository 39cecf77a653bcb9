"""Structured Streaming jobs that apply scan uploads as they arrive."""

__all__ = [
]
