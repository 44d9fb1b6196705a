"""Custom exceptions raised by the library."""

from __future__ import annotations

from pyspark.sql import DataFrame


class ConfigError(ValueError):
    """A config or an argument is incomplete, or asks for something that does not exist."""


class WriteConflict(RuntimeError):
    """A concurrent writer modified the table after this writer read it."""


class MergeError(RuntimeError):
    """A merge was aborted, leaving the table unchanged."""

    def __init__(self, table: str, tries: int, reason: object):
        super().__init__(
            f"Merge into {table} failed after {tries} attempt(s): {reason}"
        )
        self.table = table
        self.tries = tries


class AmbiguousMergeError(MergeError):
    """Multiple source rows would update one target row. `matches` holds the conflicting keys."""

    def __init__(self, table: str, tries: int, matches: DataFrame):
        super().__init__(table, tries, "several source rows match one stored row")
        self.matches = matches
