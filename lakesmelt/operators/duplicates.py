"""Row deduplication and duplicate key reporting.

Duplicates are reduced by partial aggregation before the shuffle, so a heavily skewed key costs no
more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.basics import to_lossless_json, all_not_null, quoted, struct_of
from lakesmelt.operators.columns import ColumnNames
from lakesmelt.operators.tally import Tally
from lakesmelt.settings import as_list

DUPLICATES_REMOVED = "records_duplicate"


def deduplicate(
    df: DataFrame,
    keys: ColumnNames = None,
    order_by: ColumnNames = None,
    keep_null_keys: bool | list[str] = False,
    tally: Tally | None = None,
) -> DataFrame:
    """Keep one whole row per key, or drop exact duplicates if no keys are given.

    Keeps the row with the highest `order_by` values, with nulls ranked lowest. Without `order_by`
    the choice is arbitrary but deterministic. Null keys are deduplicated like any other value
    unless `keep_null_keys` is set, which keeps all such rows; pass a list to limit this to specific
    key columns. If given, `tally` counts the rows removed.
    """
    keys, order_by = as_list(keys) or df.columns, as_list(order_by)
    value_columns = [name for name in df.columns if name not in keys]
    agg_exprs = [F.count("*").alias("_copies")]
    if value_columns:
        sort_key = struct_of(order_by) if order_by else to_lossless_json(value_columns)
        agg_exprs.append(F.max_by(struct_of(value_columns), sort_key).alias("_row"))

    if keep_null_keys:
        # Group null-key rows only with exact duplicates in the same partition, then re-expand them.
        null_key_group = F.concat_ws(
            ":", F.spark_partition_id(), to_lossless_json(df.columns)
        )
        required_keys = keep_null_keys if isinstance(keep_null_keys, list) else keys
        tagged_df = df.withColumn(
            "_copy", F.when(~all_not_null(required_keys), null_key_group)
        )
        agg_df = tagged_df.groupBy(*map(quoted, keys), "_copy").agg(*agg_exprs)
        keep_count = F.when(F.isnull("_copy"), 1).otherwise(F.col("_copies"))
    else:
        agg_df = df.groupBy(*map(quoted, keys)).agg(*agg_exprs)
        keep_count = F.lit(1)
    if tally is not None:
        agg_df = tally.watch(
            agg_df, DUPLICATES_REMOVED, F.sum(F.col("_copies") - keep_count)
        )
    if keep_null_keys:
        agg_df = agg_df.withColumn(
            "_number", F.explode(F.sequence(F.lit(1), keep_count))
        )
    return agg_df.select(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        )
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], compare: Sequence[str] = ()
) -> DataFrame:
    """Return the keys that occur more than once, with their row count as `key_rows`.

    Keys containing a null are excluded. If `compare` lists columns, `is_conflict` indicates
    whether the rows differ in those columns, as opposed to being unchanged redeliveries.
    """
    agg_exprs = [F.count("*").alias("key_rows")]
    if compare:
        values = struct_of(compare)
        agg_exprs.append((F.min(values) != F.max(values)).alias("is_conflict"))
    non_null_df = df.filter(all_not_null(keys))
    return (
        non_null_df.groupBy(*map(quoted, keys)).agg(*agg_exprs).filter("key_rows > 1")
    )
