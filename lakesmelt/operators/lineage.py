"""Lineage and audit columns that record a row's source and its content at ingestion."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions import paths
from lakesmelt.functions.basics import typed_lit, quoted_col, quoted, string_lit
from lakesmelt.operators.columns import rename_columns
from lakesmelt.run import Run, utc_now

BRONZE_TAG = "BRONZE_OK"

# Steps that apply to all string columns skip these, because audits compare them exactly.
LINEAGE_COLUMNS = (
    "file_path",
    "file_name",
    "correlation_id",
    "job_id",
    "run_id",
    "load_create_user_id",
    "load_update_user_id",
    "load_create_dtm",
    "load_update_dtm",
    "__bronze_load_ts",
    "__bronze_tag",
    "row_hash",
)


def add_row_hash(
    rows: DataFrame,
    columns: Iterable[str] | None = None,
    name: str = "row_hash",
    null_token: str | None = None,
) -> DataFrame:
    """Add a SHA-256 hash of the given columns (default: all), cast to string and joined by `||`.

    Nulls are skipped, so `(null, 'a')` and `('a', null)` have the same hash. Pass a `null_token`
    as a placeholder for null to distinguish them.
    """
    types = dict(rows.dtypes)

    def to_string(column: str) -> Column | str:
        string_col = (
            quoted(column)
            if types.get(column) == "string"
            else quoted_col(column).cast("string")
        )
        return (
            string_col
            if null_token is None
            else F.coalesce(string_col, F.lit(null_token))
        )

    string_cols = map(to_string, rows.columns if columns is None else columns)
    return rows.withColumn(name, F.sha2(F.concat_ws("||", *string_cols), 256))


def rename_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add a `source_` prefix to input columns that a lineage column would overwrite."""
    reserved = set(LINEAGE_COLUMNS) - {"file_path", "file_name"}
    conflicts = [name for name in rows.columns if name.lower() in reserved]
    return rename_columns(rows, {name: f"source_{name}" for name in conflicts})


def add_lineage(rows: DataFrame, run: Run, file_name: str | None = None) -> DataFrame:
    """Add the source file name and the run's ids, user and load timestamp.

    The file name comes from the argument, falling back to the `file_name` or `file_path` column,
    then to the file scan metadata. The timestamp is a literal, so a recomputed task writes the
    same rows.
    """
    file_columns = (name for name in ("file_name", "file_path") if name in rows.columns)
    source_file = (
        F.lit(file_name)
        if file_name
        else paths.file_name(next(file_columns, "_metadata.file_name"))
    )
    run_metadata = {
        "correlation_id": run.correlation_id,
        "job_id": run.job_id,
        "run_id": run.run_id,
        "load_create_user_id": run.user_id,
        "load_update_user_id": None,
    }
    return rows.withColumns(
        {
            "file_name": source_file,
            **{name: string_lit(value) for name, value in run_metadata.items()},
            "load_create_dtm": typed_lit(utc_now()),
            "load_update_dtm": F.lit(None).cast("timestamp_ntz"),
        }
    )


def add_bronze_tags(rows: DataFrame) -> DataFrame:
    """Add the bronze layer tag and load timestamp."""
    tags = {"__bronze_load_ts": typed_lit(utc_now()), "__bronze_tag": F.lit(BRONZE_TAG)}
    return rows.withColumns(tags)
