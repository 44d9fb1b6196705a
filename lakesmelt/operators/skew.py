"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakesmelt.functions.basics import all_of, find_referenced_columns, quoted
from lakesmelt.scratch import materialized
from lakesmelt.session import task_slots

# Session config key: a key with at most this many rows is never worth splitting.
MIN_ROWS_SETTING = "spark.lakesmelt.hotKeys.minRows"
_DEFAULT_MIN_ROWS = 20_000

# Keys are counted in this many hash buckets, which bounds the result regardless of key cardinality.
_NUM_BUCKETS = 65_536

# A hot bucket must exceed this multiple of the average size; smaller ones just hold many normal keys.
_MIN_BUCKET_RATIO = 8

# A lookup table of known size, such as feeds or limits, is broadcast up to this many rows.
MAX_BROADCAST_ENTRIES = 20_000


@dataclass(frozen=True)
class HotKeys:
    """Hash buckets too large for one task, with the task count for each and their total row count."""

    keys: Sequence[str]
    tasks: Mapping[int, int] = field(default_factory=dict)
    row_count: int = 0

    def __bool__(self) -> bool:
        return bool(self.tasks)

    @cached_property
    def is_hot(self) -> Column:
        return _hash_bucket(self.keys).isin(*self.tasks)

    @cached_property
    def task_count(self) -> Column:
        """The number of tasks over which a row's key is spread."""
        tasks_by_bucket = F.map_from_arrays(
            F.lit(list(self.tasks)), F.lit(list(self.tasks.values()))
        )
        return F.when(self.is_hot, tasks_by_bucket[_hash_bucket(self.keys)]).otherwise(
            1
        )


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.hash(*map(quoted, keys)), F.lit(_NUM_BUCKETS)) if keys else F.lit(0)


def get_min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS)))


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    max_key_rows: int | None = None,
    weight: str | None = None,
) -> HotKeys:
    """Detect hot keys by counting rows per hash bucket, in one scan of the key columns.

    `max_key_rows` is any known upper bound on the rows per key, such as the total row count. The
    scan is skipped when that is too small for a key to be hot. For pre-aggregated input, `weight`
    names the column that holds the row counts.
    """
    spark = df.sparkSession
    min_hot_rows = get_min_hot_rows(spark)
    if max_key_rows is not None and max_key_rows <= min_hot_rows:
        return HotKeys(keys)
    count_expr = F.count("*") if weight is None else F.sum(weight)
    buckets_df = df.groupBy(_hash_bucket(keys).alias("bucket")).agg(
        count_expr.alias("count")
    )
    observation = Observation()
    observed_df = buckets_df.observe(observation, F.sum("count").alias("total"))
    large_buckets = observed_df.filter(F.col("count") > min_hot_rows).collect()
    if not large_buckets:
        return HotKeys(keys)
    total_rows = observation.get["total"]
    rows_per_task = total_rows / max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), task_slots(spark)
    )
    threshold = max(rows_per_task, _MIN_BUCKET_RATIO * total_rows / _NUM_BUCKETS)
    hot_sizes = {bucket: size for bucket, size in large_buckets if size > threshold}
    tasks_by_bucket = {
        bucket: math.ceil(2 * size / rows_per_task)
        for bucket, size in hot_sizes.items()
    }
    return HotKeys(keys, tasks_by_bucket, sum(hot_sizes.values()))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    hot: HotKeys,
    condition: Column,
    how: str = "inner",
    aliases: tuple[str, str] = ("l", "r"),
    right_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the left side's hot keys across tasks.

    `condition` refers to the two `aliases` and must require `hot.keys` to equal `right_keys`,
    which default to the same names. Right rows are replicated only for hot keys.
    Left rows are salted by input partition ID, which spreads even exact duplicates and produces
    the same salt when a lost task is recomputed.
    """
    right_hot = replace(hot, keys=right_keys or hot.keys)
    if hot and are_hash_compatible(left, right, hot.keys, right_hot.keys):
        left = left.withColumn("_salt", F.pmod(F.spark_partition_id(), hot.task_count))
        right = right.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), right_hot.task_count - 1))
        )
        condition = condition & build_join_condition(["_salt"], aliases=aliases)
    return left.alias(aliases[0]).join(right.alias(aliases[1]), condition, how)


def are_hash_compatible(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
) -> bool:
    """Return whether equal keys hash equally, which requires identical types and no collation."""
    left_types, right_types = (
        {name.lower(): data_type for name, data_type in df.dtypes}
        for df in (left, right)
    )
    type_pairs = (
        (left_types.get(left_key.lower(), ""), right_types.get(right_key.lower()))
        for left_key, right_key in zip(left_keys, right_keys)
    )
    return all(
        left_type == right_type and "collate" not in left_type
        for left_type, right_type in type_pairs
    )


def build_join_condition(
    keys: Sequence[str],
    nulls_match: bool = False,
    aliases: tuple[str, str] = ("l", "r"),
) -> Column:
    """Build an equi-join condition on `keys` between two aliased DataFrames."""
    column_pairs = (
        [F.col(f"{alias}.{quoted(key)}") for alias in aliases] for key in keys
    )
    return all_of(
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in column_pairs
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    max_key_rows: int | None = None,
    entry_count: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Enrich `df` with the non-key columns of `lookup_df`, which must have one row per key.

    The lookup table is broadcast if `entry_count` shows it is small enough. Otherwise hot keys are
    salted; they are detected from `df` unless passed as `hot`.
    """
    if entry_count is not None and entry_count <= MAX_BROADCAST_ENTRIES:
        lookup_df, hot = F.broadcast(lookup_df), HotKeys(keys)
    elif hot is None:
        hot = find_hot_keys(df, keys, max_key_rows)
    joined_df = salted_join(
        df, lookup_df, hot, build_join_condition(keys, nulls_match), how
    )
    lookup_columns = [name for name in lookup_df.columns if name not in keys]
    left_columns = (
        f"l.{quoted(name)}" for name in df.columns if name not in lookup_columns
    )
    return joined_df.select(
        *left_columns, *(f"r.{quoted(name)}" for name in lookup_columns)
    )


def filter_by_subqueries(
    df: DataFrame, predicates: Sequence[str], max_key_rows: int | None = None
) -> DataFrame:
    """Filter rows by predicates that contain subqueries.

    Spark plans these as joins that cannot be salted directly. If the referenced columns have a hot
    key, the predicates are evaluated once per distinct value and the results are joined back.
    """
    condition = all_of(map(F.expr, predicates))
    keys = find_referenced_columns(" ".join(predicates), df.columns)
    hot = find_hot_keys(df, keys, max_key_rows) if _can_group_by(df, keys) else None
    if not hot:
        return df.filter(condition)
    # Materialize the distinct values, or Spark pushes the predicates back down to the input rows.
    distinct_df = materialized(df.select(*map(quoted, keys)).distinct()).rows
    # A union inherits column names from its first input, which restores their table qualifiers.
    matching_keys_df = (
        df.select(*map(quoted, keys)).limit(0).union(distinct_df).filter(condition)
    )
    filtered_df = salted_join(
        df, matching_keys_df, hot, build_join_condition(keys, nulls_match=True), "semi"
    )
    return filtered_df.select(*map(quoted, df.columns))


def _can_group_by(df: DataFrame, keys: Sequence[str]) -> bool:
    key_types = [data_type for name, data_type in df.dtypes if name in keys]
    return bool(key_types) and not any(
        "map<" in key_type or "variant" in key_type for key_type in key_types
    )
