"""Type inference for string columns, based on a full scan of their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakesmelt.functions.basics import matches, quoted_col
from lakesmelt.operators.casts import apply_casts

# Values with a leading zero are treated as identifiers, since a numeric cast would drop the zero.
_PLAIN_NUMBER = r"[+-]?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"

# One bit flag per kind of value, so a column's kinds can be aggregated with `bit_or`.
_NUMBER, _SCIENTIFIC, _DAY, _MOMENT, _BOOLEAN, _TEXT = (1 << bit for bit in range(6))

_TYPE_BY_KINDS = {
    _SCIENTIFIC: "double",
    _SCIENTIFIC | _NUMBER: "double",
    _DAY: "date",
    _MOMENT: "timestamp_ntz",
    _MOMENT | _DAY: "timestamp_ntz",
    _BOOLEAN: "boolean",
}


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer a type that fits every value of each string column, in a single pass.

    Leading and trailing spaces are ignored. Fixed-point numbers are inferred as exact decimals. A
    single non-conforming value keeps the whole column as string, so casting never loses a value.
    """
    if not columns:
        return {}
    column_stats = df.select(
        *(_aggregate_type_stats(F.trim(quoted_col(name))) for name in columns)
    ).first()
    return {name: _narrowest_type(stats) for name, stats in zip(columns, column_stats)}


def apply_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to the types returned by `infer_types`."""
    types = infer_types(df, columns)
    return apply_casts(
        df, [{"column": name, "to_type": types[name]} for name in columns]
    )


def _aggregate_type_stats(value: Column) -> Column:
    """Aggregate a column's type flags and its maximum integer and fractional digit counts."""
    is_valid_datetime = value.try_cast("timestamp_ntz").isNotNull()
    type_flag = (
        F.when(value.isNull(), 0)
        .when(matches(value, _PLAIN_NUMBER), _NUMBER)
        .when(matches(value, _PLAIN_NUMBER + "[eE][+-]?[0-9]{1,2}"), _SCIENTIFIC)
        .when(matches(value, _DATE) & is_valid_datetime, _DAY)
        .when(matches(value, _TIMESTAMP) & is_valid_datetime, _MOMENT)
        .when(matches(value, "(?i)true|false"), _BOOLEAN)
        .otherwise(_TEXT)
    )
    integer_part = F.substring_index(value, ".", 1)
    return F.struct(
        F.bit_or(type_flag).alias("kinds"),
        F.max(F.length(F.ltrim(integer_part, F.lit("+-")))).alias("whole_digits"),
        F.greatest(F.max(F.length(value) - F.length(integer_part) - 1), F.lit(0)).alias(
            "decimals"
        ),
    )


def _narrowest_type(stats: Row) -> str:
    if stats.kinds == _NUMBER:
        precision = stats.whole_digits + stats.decimals
        if stats.decimals == 0 and precision <= 18:
            return "bigint"
        if precision <= 38:
            return f"decimal({18 if precision <= 18 else 38},{stats.decimals})"
    return _TYPE_BY_KINDS.get(stats.kinds, "string")
