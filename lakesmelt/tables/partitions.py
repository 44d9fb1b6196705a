"""Partitioned writes and partition pruning. Partitions are identified by their string value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.basics import quoted_col
from lakesmelt.operators.merge import MergeJoin
from lakesmelt.scratch import write_parquet
from lakesmelt.storage import Location
from lakesmelt.tables.versions import NULL_PARTITION, Version

# Partition by a copy of the partition column so the original stays in the data files.
_PARTITION_KEY_COLUMN = "partition__key"

# Maximum writer tasks per partition, unless Spark splits an oversized partition further.
_NUM_WRITERS = 8


def _to_partition_value(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(NULL_PARTITION))


def write_partitions(
    df: DataFrame, column: str, output_dir: Location
) -> tuple[int, dict[str, str]]:
    """Write `df` to a new directory and return the row count and each partition's subdirectory."""
    salt = F.spark_partition_id() % _NUM_WRITERS
    salted_df = df.withColumns(
        {
            _PARTITION_KEY_COLUMN: _to_partition_value(quoted_col(column)),
            "_writer": salt,
        }
    )
    rebalanced_df = salted_df.hint("rebalance", _PARTITION_KEY_COLUMN, "_writer").drop(
        "_writer"
    )
    row_count = write_parquet(rebalanced_df, output_dir, _PARTITION_KEY_COLUMN)
    partition_dirs = (
        name
        for name in output_dir.names()
        if name.startswith(f"{_PARTITION_KEY_COLUMN}=")
    )
    return row_count, {name.partition("=")[2]: name for name in partition_dirs}


def collect_partition_values(df: DataFrame, column: Column) -> set[str]:
    """Collect distinct partition values. The result is no larger than the catalog's own listing."""
    return {
        value
        for (value,) in df.select(_to_partition_value(column)).distinct().collect()
    }


def find_affected_partitions(version: Version, join: MergeJoin) -> set[str] | None:
    """Return the partitions a merge may match or write to, or None if pruning is not possible."""
    column = version.partition_by
    source_df = join.source
    if not column or not join.merge.copies_from_source(column, source_df):
        return None
    partitions = set()
    if column.lower() in map(str.lower, source_df.columns):
        partitions = collect_partition_values(
            source_df, quoted_col(column).try_cast(version.schema[column].dataType)
        )
    if join.merge.requires_equal(column):
        return partitions
    return (
        partitions | collect_partition_values(join.candidates, quoted_col(column))
        if join.key_filter
        else None
    )
