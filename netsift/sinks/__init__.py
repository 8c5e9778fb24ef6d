"""Text report layouts and writers."""

__all__ = []
