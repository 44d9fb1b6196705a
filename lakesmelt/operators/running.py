"""Running totals and ranks for groups too large for one task.

A window sorts each group in a single task. To avoid that, hot groups are range-partitioned on the
order column. Each range runs its own window, offset by the totals of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lakesmelt.functions.basics import (
    LOSSLESS_JSON_OPTIONS,
    quoted_col,
    quoted,
    struct_of,
)
from lakesmelt.operators.columns import ColumnNames, select_columns
from lakesmelt.operators.skew import HotKeys, find_hot_keys
from lakesmelt.settings import Settings, as_list, validate_choice

# Function name -> (partial aggregate over rows, final aggregate over the per-range results).
_AGGREGATES = {
    "sum": (F.sum, F.sum),
    "count": (F.count, F.sum),
    "rank": (F.count, F.sum),
    "min": (F.min, F.min),
    "max": (F.max, F.max),
}

# Sample size per range for estimating boundaries, as in Spark's own range partitioning.
# Boundaries only affect which task processes a row, never the result.
_VALUES_PER_RANGE = 200


@dataclass(frozen=True)
class RunningColumn:
    """`function` of `expr` over preceding and tied rows, or the whole group with `scope="group"`.

    `rank` is one more than the number of strictly preceding rows.
    """

    name: str
    function: str
    expr: str = "1"
    scope: str = "running"

    def __post_init__(self) -> None:
        validate_choice(self.function, _AGGREGATES, "running function")
        valid_scopes = ["running"] if self.function == "rank" else ["running", "group"]
        validate_choice(self.scope, valid_scopes, f"scope for {self.function}")

    def total(self) -> Column:
        partial_agg, _ = _AGGREGATES[self.function]
        return partial_agg(F.expr("1" if self.function == "rank" else self.expr))

    def merged(self, totals_column: str) -> Column:
        _, final_agg = _AGGREGATES[self.function]
        return final_agg(totals_column)

    def over(self, window: WindowSpec) -> Column:
        """Build the column as a standard window expression over an ordered window."""
        if self.function == "rank":
            return F.rank().over(window).cast("bigint")
        frame_end = (
            Window.unboundedFollowing if self.scope == "group" else Window.currentRow
        )
        return self.total().over(
            window.rangeBetween(Window.unboundedPreceding, frame_end)
        )

    def continued(self, local_result: Column, offset: Column) -> Column:
        """Combine a row's result within its range with the offset from `_compute_range_offsets`."""
        if self.scope == "group":
            return F.when(F.col("_hot"), offset["whole"]).otherwise(local_result)
        if self.function == "rank":
            return F.zeroifnull(offset["before"]) + local_result
        if self.function in ("min", "max"):
            combined = (F.least if self.function == "min" else F.greatest)(
                offset["before"], local_result
            )
        else:
            combined = F.coalesce(
                offset["before"] + local_result, offset["before"], local_result
            )
        return F.when(F.col("_tied"), offset["through"]).otherwise(combined)


def add_running_columns(
    rows: DataFrame,
    partition_by: ColumnNames,
    order_by: str,
    columns: Iterable[RunningColumn | Settings],
    max_key_rows: int | None = None,
) -> DataFrame:
    """Add running columns per group, ordered by `order_by` with nulls first.

    The results match those of standard window functions. Tied rows get equal values.
    """
    keys = as_list(partition_by)
    columns = [
        c if isinstance(c, RunningColumn) else RunningColumn(**c) for c in columns
    ]
    group_window = Window.partitionBy(*map(quoted, keys)).orderBy(quoted(order_by))
    windowed_df = rows.withColumns(
        {column.name: column.over(group_window) for column in columns}
    )
    hot = find_hot_keys(rows, keys, max_key_rows)
    if not hot:
        return windowed_df

    ranged_df = _assign_ranges(rows, hot, order_by)
    range_keys = ["_group", "_range", "_salt"]
    salted_df = ranged_df.withColumn("_salt", F.pmod(F.spark_partition_id(), "_salts"))
    joined_df = salted_df.join(
        _compute_range_offsets(ranged_df, columns), range_keys, "left"
    )
    range_window = Window.partitionBy(*range_keys).orderBy(quoted(order_by))
    dtypes = dict(windowed_df.dtypes)
    exprs = {
        c.name: c.continued(c.over(range_window), F.col(f"_offset_{i}")).cast(
            dtypes[c.name]
        )
        for i, c in enumerate(columns)
    }
    return select_columns(joined_df.withColumns(exprs), windowed_df.columns)


def _assign_ranges(rows: DataFrame, hot: HotKeys, order_by: str) -> DataFrame:
    """Assign ordered range IDs to the rows of hot groups; every other group is a single range.

    Rows between two boundaries get an even ID. Rows on a boundary, and nulls, get an odd ID. A very
    frequent value always becomes a boundary, and because all rows in an odd range are tied, they
    can be salted across `_salts` tasks.
    """
    order_col = quoted_col(order_by)
    num_ranges = sum(hot.tasks.values())
    fraction = min(1.0, _VALUES_PER_RANGE * num_ranges / hot.row_count)
    bounds = _compute_range_boundaries(
        rows.filter(hot.is_hot).select(order_col).sample(fraction, seed=0), num_ranges
    )
    strides = F.lit([1 << bit for bit in reversed(range(num_ranges.bit_length()))])
    binary_search = F.aggregate(
        strides,
        F.lit(0),
        lambda idx, stride: F.when(
            F.get(bounds, idx + stride - 1) < order_col, idx + stride
        ).otherwise(idx),
        lambda idx: 2 * idx + F.get(bounds, idx).eqNullSafe(order_col).cast("int"),
    )
    range_id = (
        F.when(~F.col("_hot"), 0).when(order_col.isNull(), -1).otherwise(binary_search)
    )
    return (
        rows.withColumn("_group", struct_of(hot.keys) if hot.keys else F.lit(True))
        .withColumn("_hot", hot.is_hot)
        .withColumn("_range", range_id)
        .withColumn("_tied", F.pmod("_range", F.lit(2)) == 1)
        .withColumn("_salts", F.when(F.col("_tied"), hot.task_count).otherwise(1))
    )


def _compute_range_boundaries(sample_df: DataFrame, num_ranges: int) -> Column:
    """Return a constant array of distinct boundaries that split a column into roughly equal ranges.

    `sample_df` is a bounded, single-column sample. Sorting it works for any orderable type. The
    boundaries are collected as JSON because Python types cannot represent every date or timestamp.
    """
    sorted_df = sample_df.select(
        F.sort_array(F.collect_list(sample_df[0])).alias("sample")
    )
    steps = F.sequence(F.lit(1), F.lit(num_ranges))
    stride = F.size("sample") / num_ranges
    quantiles = F.transform(
        steps, lambda step: F.get("sample", (step * stride).cast("int"))
    )
    bounds_json = sorted_df.select(F.to_json(quantiles, LOSSLESS_JSON_OPTIONS)).first()[
        0
    ]
    bounds = F.from_json(
        F.lit(bounds_json),
        ArrayType(sample_df.schema[0].dataType),
        LOSSLESS_JSON_OPTIONS,
    )
    return F.sort_array(F.array_distinct(F.array_compact(bounds)))


def _compute_range_offsets(
    ranged_df: DataFrame, columns: Sequence[RunningColumn]
) -> DataFrame:
    """Compute each column's exclusive prefix, inclusive prefix and group total per hot-group range."""
    totals = (column.total().alias(f"_total_{i}") for i, column in enumerate(columns))
    totals_df = (
        ranged_df.filter("_hot").groupBy("_group", "_range", "_salts").agg(*totals)
    )
    window = Window.partitionBy("_group").orderBy("_range")
    frame_ends = {
        "before": -1,
        "through": Window.currentRow,
        "whole": Window.unboundedFollowing,
    }
    frames = {
        name: window.rowsBetween(Window.unboundedPreceding, frame_ends[name])
        for name in frame_ends
    }
    offsets = {
        f"_offset_{i}": F.struct(
            *(
                column.merged(f"_total_{i}").over(frames[name]).alias(name)
                for name in frames
            )
        )
        for i, column in enumerate(columns)
    }
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt")
    return totals_df.withColumns(offsets).select(
        "_group", "_range", exploded_salt, *offsets
    )
