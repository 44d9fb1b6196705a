"""Strict parsing of strings into typed values.

Spark's casts are lenient: they round `1.005`, accept `1e3`, and parse a bare year as a timestamp.
These parsers return null for such input so that data quality rules can catch it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from lakesmelt.functions.basics import matches
from lakesmelt.functions.times import to_utc_ntz

# Accepted formats, matched after trimming leading and trailing spaces.
_INTEGER_PATTERN = "[+-]?[0-9]{1,18}"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Spark datetime pattern letters that denote a time zone or offset.
_ZONE_LETTERS = "[VzOXxZ]"


def _get_type_pattern(data_type: DataType) -> str | None:
    if isinstance(data_type, IntegralType):
        return _INTEGER_PATTERN
    if isinstance(data_type, DecimalType):
        fraction = rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        return (
            f"[+-]?[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}{fraction}"
        )
    if isinstance(data_type, DateType):
        return _DATE_PATTERN
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return _TIMESTAMP_PATTERN
    return None


def well_formed(text: Column, data_type: DataType) -> Column:
    """Cast a string to `data_type`, returning null if it is malformed or out of range."""
    trimmed = F.trim(text)
    pattern = _get_type_pattern(data_type)
    converted = trimmed.try_cast(data_type)
    return F.when(matches(trimmed, pattern), converted) if pattern else converted


def apply_implied_decimal(digits: Column, scale: int) -> Column:
    """Append an exponent for `scale` implied decimal places so that a later cast is exact."""
    return F.concat(digits, F.lit(f"E-{scale}")) if scale else digits


def parse_datetime(text: Column, pattern: str, data_type: DataType) -> Column:
    """Parse a date or timestamp using a pattern such as `dd.MM.yyyy`, returning null if invalid.

    Input without a time zone is parsed as UTC, so DST gaps in the session zone cannot shift it.
    """
    if not re.search(_ZONE_LETTERS, re.sub("'[^']*'", "", pattern)):
        # Reject unexpected plus signs, which would allow years with more than four digits.
        unsigned = text if "+" in pattern else F.when(~text.contains("+"), text)
        text = F.concat(unsigned, F.lit(" Z"))
        pattern = pattern + " X"
    parsed_ts = F.try_to_timestamp(text, F.lit(pattern))
    utc_ntz = to_utc_ntz(parsed_ts)
    value = (
        parsed_ts if isinstance(data_type, TimestampType) else utc_ntz.cast(data_type)
    )
    return F.when(F.year(utc_ntz).between(1, 9999), value)
