"""Shared helpers for identifiers, literals and predicates."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON options that preserve microsecond precision in timestamps.
LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def quoted(name: str) -> str:
    """Quote a column or table name with backticks so it can contain special characters."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, without treating dots as struct field access."""
    return F.col(quoted(name))


def struct_of(columns: Iterable[str]) -> Column:
    """Combine the columns into a struct. Structs compare field by field, with nulls first."""
    return F.struct(*map(quoted, columns))


def to_lossless_json(columns: Iterable[str]) -> Column:
    """Serialize the columns to JSON so that different values always give different strings."""
    return F.to_json(struct_of(columns), LOSSLESS_JSON_OPTIONS)


def typed_lit(value: Any) -> Column:
    """Create a literal like `F.lit`, but map naive datetimes to `timestamp_ntz`."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return F.lit(value.isoformat(" ")).cast("timestamp_ntz")
    return F.lit(value)


def string_lit(value: str | None) -> Column:
    """Create a string-typed literal, even when the value is null."""
    return F.lit(value) if isinstance(value, str) else F.lit(value).cast("string")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a Java regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_not_null(columns: Iterable[str]) -> Column:
    return all_of(F.isnotnull(quoted(name)) for name in columns)


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def find_referenced_columns(sql: str, columns: Iterable[str]) -> list[str]:
    """Return the columns that appear as whole words in `sql`. No others can affect its result."""

    def is_referenced(name: str) -> bool:
        pattern = rf"(?<!\w){re.escape(name.replace('`', '``'))}(?!\w)"
        return re.search(pattern, sql, re.IGNORECASE) is not None

    return list(filter(is_referenced, columns))
