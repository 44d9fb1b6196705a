"""Standardization of column names, and of case and padding in string columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakesmelt.functions.basics import quoted
from lakesmelt.operators.columns import (
    ColumnNames,
    get_existing_columns,
    rename_columns,
)
from lakesmelt.operators.lineage import LINEAGE_COLUMNS
from lakesmelt.settings import validate_choice, is_on


def standardize(
    rows: DataFrame,
    rename_map: Mapping[str, str] | None = None,
    case: str | None = None,
    trim_strings: bool = False,
    strip_whitespace: ColumnNames = None,
    lowercase: ColumnNames = None,
    uppercase: ColumnNames = None,
) -> DataFrame:
    """Rename columns and normalize strings in parameter order, as a single projection.

    `case` (`lower`, `upper` or `none`) and `trim_strings` apply to every string column except the
    lineage columns. The three column lists use the names after renaming, and missing columns are
    ignored. Trimming removes leading and trailing spaces only, not other whitespace.
    """
    case = validate_choice(case or "none", ("lower", "upper", "none"), "case")
    rows = rename_columns(rows, rename_map or {})
    string_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, StringType) and field.name not in LINEAGE_COLUMNS
    ]
    transforms = [
        (
            F.lower if case == "lower" else F.upper,
            string_columns if case != "none" else None,
        ),
        (F.trim, string_columns if is_on(trim_strings) else None),
        (F.trim, strip_whitespace),
        (F.lower, lowercase),
        (F.upper, uppercase),
    ]
    exprs: dict[str, Column] = {}
    for transform, names in transforms:
        for name in get_existing_columns(rows, names):
            exprs[name] = transform(exprs.get(name, quoted(name)))
    return rows.withColumns(exprs)
