"""Incremental layer runs that process only the data added since the previous run."""

__all__ = []
