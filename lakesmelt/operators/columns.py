"""Row-level transformations: rename, select, add and fill columns, and filter rows."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.errors import ConfigError
from lakesmelt.functions.basics import all_of, quoted
from lakesmelt.functions.names import sanitize_column_names
from lakesmelt.settings import Settings, as_list, is_on

logger = logging.getLogger(__name__)

ColumnNames = str | Iterable[str] | None


def get_existing_columns(rows: DataFrame, names: ColumnNames) -> list[str]:
    """Return the names that exist as columns, deduplicated and in the order given."""
    return [name for name in dict.fromkeys(as_list(names)) if name in rows.columns]


def select_columns(rows: DataFrame, names: ColumnNames) -> DataFrame:
    """Select the listed columns in the order given; missing columns are ignored."""
    return rows.selectExpr(*map(quoted, get_existing_columns(rows, names)))


def drop_columns(rows: DataFrame, names: ColumnNames) -> DataFrame:
    """Drop the listed columns; missing columns are ignored."""
    return rows.drop(*get_existing_columns(rows, names))


def move_to_end(rows: DataFrame, names: ColumnNames) -> DataFrame:
    """Move the listed columns to the end; missing columns are ignored."""
    trailing = get_existing_columns(rows, names)
    return select_columns(
        rows, [name for name in rows.columns if name not in trailing] + trailing
    )


def _with_column_names(rows: DataFrame, names: list[str]) -> DataFrame:
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ConfigError(
            f"Renaming would give several columns the name {', '.join(duplicates)}."
        )
    return rows if names == rows.columns else rows.toDF(*names)


def rename_columns(rows: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns sequentially, so each rename applies to the result of the previous ones."""
    names = rows.columns
    for old, new in renames.items():
        names = [new if name == old else name for name in names]
    return _with_column_names(rows, names)


def replace_in_names(rows: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    """Replace substrings, such as dots, in every column name."""
    names = rows.columns
    for old, new in replacements.items():
        names = [name.replace(old, new) for name in names]
    return _with_column_names(rows, names)


def sanitize_names(rows: DataFrame) -> DataFrame:
    """Make column names valid for a table and case-insensitively unique."""
    return _with_column_names(
        rows, sanitize_column_names(rows.columns, identity=str.lower)
    )


def add_columns(rows: DataFrame, entries: Iterable[Settings]) -> DataFrame:
    """Add a column for each `{name, expr}` entry in order; entries may reference earlier ones.

    A generator with multiple outputs, such as `posexplode`, takes a list of new names.

    An entry that is incomplete or fails analysis is skipped with a warning, so one config can
    serve feeds with slightly different schemas. With `required: true` it fails the run instead.
    """
    for entry in entries:
        name = entry.get("name")
        expression = entry.get("expr")
        reason = "it needs a name and an expression"
        if name and expression:
            try:
                rows = _add_derived_columns(rows, name, F.expr(expression))
                continue
            except AnalysisException as error:
                reason = error.getMessage()
        if is_on(entry.get("required")):
            raise ConfigError(f"Cannot add column {name}: {reason}")
        logger.warning("Skipped column %s: %s", name, reason)
    return rows


def _add_derived_columns(
    rows: DataFrame, name: str | Iterable[str], value: Column
) -> DataFrame:
    if isinstance(name, str):
        return rows.withColumn(name, value)
    return rows.select("*", value.alias(*name))


def fill_nulls(rows: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Fill nulls with a per-column value, preserving types; missing columns are ignored."""
    fill_values = {
        quoted(name): values[name] for name in get_existing_columns(rows, values)
    }
    return rows.fillna(fill_values) if fill_values else rows


def apply_filters(rows: DataFrame, predicates: ColumnNames) -> DataFrame:
    """Keep the rows that satisfy every predicate. Predicates may contain subqueries."""
    return rows.filter(all_of(map(F.expr, as_list(predicates))))


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df
