"""Parsing of fixed-width text lines into typed columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType

from lakesmelt.functions.basics import matches, quoted_col, null_if_empty
from lakesmelt.functions.parsing import (
    parse_datetime,
    well_formed,
    apply_implied_decimal,
)
from lakesmelt.settings import Settings, is_on, require_keys


def cut_fields(
    rows: DataFrame, fields: Iterable[Settings], column: str = "value"
) -> DataFrame:
    """Add a column for each `{name, start, length, type}`, using 1-based character positions.

    Strings are trimmed and become null if empty. A number must fill its field with digits, after a
    sign if it is `signed`, so a truncated number becomes null rather than a smaller value. The
    decimal point is implied by the type's scale. Dates and timestamps take a `format`.
    """
    line = quoted_col(column)
    return rows.withColumns(
        {field.get("name"): _parse_field(line, field) for field in fields}
    )


def _parse_field(line: Column, field: Settings) -> Column:
    require_keys(field, "A fixed-width field", "name", "start", "length")
    length = int(field["length"])
    raw_value = line.substr(int(field["start"]), length)
    data_type = DataType.fromDDL(field.get("type", "string"))
    if isinstance(data_type, StringType):
        return null_if_empty(F.trim(raw_value))
    if field.get("format"):
        return parse_datetime(raw_value, field["format"], data_type)
    if not isinstance(data_type, IntegralType | DecimalType):
        return well_formed(raw_value, data_type)
    pattern = (
        f"[+-][0-9]{{{length - 1}}}"
        if is_on(field.get("signed"))
        else f"[0-9]{{{length}}}"
    )
    scale = data_type.scale if isinstance(data_type, DecimalType) else 0
    return F.when(
        matches(raw_value, pattern),
        apply_implied_decimal(raw_value, scale).try_cast(data_type),
    )
