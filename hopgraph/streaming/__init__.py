"""Structured Streaming jobs: tables kept current as edge uploads, score lines and dump pages arrive."""

__all__ = [
]
