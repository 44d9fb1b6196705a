"""Type casting for string columns, and cast failure metrics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from lakesmelt.functions import json_values
from lakesmelt.functions.basics import quoted_col, quoted
from lakesmelt.functions.parsing import parse_datetime, well_formed
from lakesmelt.settings import Settings, validate_choice

CAST_MODES = ("lenient", "well_formed", "strict")


def apply_casts(rows: DataFrame, casts: Iterable[Settings]) -> DataFrame:
    """Cast columns using `{column, to_type}` entries, skipping missing columns and empty types.

    An entry's `mode` controls how invalid values are handled, regardless of the session's ANSI
    setting: `lenient` (the default) returns null if Spark cannot cast the value, `well_formed`
    returns null unless it is in the type's standard format, and `strict` fails the run. `format`
    sets the date or timestamp pattern.
    """
    return rows.withColumns(_build_cast_columns(rows, casts))


def _build_cast_columns(
    rows: DataFrame, casts: Iterable[Settings]
) -> dict[str, Column]:
    types = {field.name: field.dataType for field in rows.schema}
    cast_exprs: dict[str, Column] = {}
    for entry in casts:
        name = entry.get("column")
        if name in types and entry.get("to_type"):
            target_type = DataType.fromDDL(entry["to_type"])
            cast_exprs[name] = _cast(
                cast_exprs.get(name, quoted_col(name)), types[name], target_type, entry
            )
            types[name] = target_type
    return cast_exprs


def _cast(
    value: Column, source_type: DataType, target_type: DataType, entry: Settings
) -> Column:
    mode = validate_choice(entry.get("mode", "lenient"), CAST_MODES, "cast mode")
    if isinstance(source_type, StringType) and entry.get("format"):
        result = parse_datetime(value, entry["format"], target_type)
    elif isinstance(source_type, StringType) and mode == "well_formed":
        result = well_formed(value, target_type)
    else:
        result = value.try_cast(target_type)
    if mode != "strict":
        return result
    cast_error = F.raise_error(
        f"A value of {entry['column']} is not a valid {entry['to_type']}."
    )
    return F.coalesce(result, F.when(value.isNotNull(), cast_error))


def cast_all_to_string(rows: DataFrame) -> DataFrame:
    """Cast every column to string, including nested types."""
    return rows.withColumns(
        {name: quoted_col(name).cast("string") for name in rows.columns}
    )


def parse_json_column(rows: DataFrame, column: str, schema: str) -> DataFrame:
    """Parse a JSON object column into a struct. Malformed JSON and mistyped fields become null."""
    value = quoted_col(column)
    struct_type = StructType.fromDDL(schema)
    body_type = json_values.to_variant_schema(struct_type)
    return (
        rows.withColumn(column, json_values.parse_envelope(value, body_type))
        .withColumn(column, json_values.extract_envelope_body(value))
        .withColumn(column, json_values.cast_record(value, struct_type))
    )


def count_cast_failures(
    rows: DataFrame, casts: Iterable[Settings], group_by: Sequence[str]
) -> DataFrame:
    """Count converted, missing and failed values per group and cast column.

    Also reports the minimum failed value. All columns are counted in a single aggregation and
    then unpivoted into rows.
    """
    failed_values, column_stats = {}, []
    for name, cast_expr in _build_cast_columns(rows, casts).items():
        value = quoted_col(name)
        failed_col = f"_lost_{len(column_stats)}"
        failed_values[failed_col] = F.when(cast_expr.isNull(), value.cast("string"))
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                (F.count(value) - F.count(failed_col)).alias("converted"),
                (F.count("*") - F.count(value)).alias("missing"),
                F.count(failed_col).alias("failed"),
                F.min(failed_col).alias("least_failed"),
            )
        )
    keys = [quoted(name) for name in group_by]
    stats_df = (
        rows.withColumns(failed_values)
        .groupBy(*keys)
        .agg(F.array(column_stats).alias("_measures"))
    )
    return stats_df.select(*keys, F.inline("_measures"))
