"""Snapshot diffing to produce a change feed for downstream tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.basics import quoted, struct_of
from lakesmelt.operators.columns import union_by_name
from lakesmelt.operators.key_filter import KeyFilter
from lakesmelt.operators.skew import are_hash_compatible


def diff_snapshots(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Return one row per changed key, with `change_type`, `changed_columns`, `old` and `new`.

    The change type is `insert`, `update` or `delete`. A column missing from one snapshot is treated
    as null there, and duplicate keys resolve to the maximum row. The snapshots are compared in a
    single aggregation, which matches null keys and avoids an outer join.

    Pass `source` if only its keys can have changed, to prune other rows before the shuffle.
    """
    if source is not None and all(
        are_hash_compatible(df, source, keys, keys) for df in (before, after)
    ):
        if key_filter := KeyFilter.of(source, keys):
            before, after = key_filter.candidates(before), key_filter.candidates(after)
    combined_df = union_by_name(before, after.withColumn("_is_new", F.lit(True)))
    columns = [name for name in combined_df.columns if name != "_is_new"]
    row = struct_of(columns)
    old = F.col("old")
    new = F.col("new")
    paired_df = combined_df.groupBy(*map(quoted, keys)).agg(
        F.max(F.when(F.isnull("_is_new"), row)).alias("old"),
        F.max(F.when(F.col("_is_new"), row)).alias("new"),
    )
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    diff_exprs = (
        F.when(~old[name].eqNullSafe(new[name]), name)
        for name in columns
        if name not in keys
    )
    changed_columns = F.array_compact(F.array(*diff_exprs).cast("array<string>"))
    return paired_df.filter(~old.eqNullSafe(new)).select(
        *map(quoted, keys),
        change_type.alias("change_type"),
        changed_columns.alias("changed_columns"),
        old,
        new,
    )
