"""Arithmetic on `timestamp_ntz` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def epoch_micros(timestamp_ntz: Column) -> Column:
    return F.call_function("div", timestamp_ntz - F.expr(_EPOCH), F.expr(_MICROSECOND))


def from_epoch_micros(micros: Column) -> Column:
    return F.expr(_EPOCH) + micros * F.expr(_MICROSECOND)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return F.call_function("div", end - start, F.expr(_MICROSECOND)) / 1e6


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a Spark `timestamp` to a `timestamp_ntz` in UTC."""
    return from_epoch_micros(F.unix_micros(timestamp))
