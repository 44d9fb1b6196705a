"""Config-driven grouped aggregations."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lakesmelt.errors import ConfigError
from lakesmelt.functions.basics import any_of, quoted, struct_of
from lakesmelt.operators.columns import (
    ColumnNames,
    get_existing_columns,
    select_columns,
)
from lakesmelt.operators.key_filter import KeyFilter
from lakesmelt.operators.running import RunningColumn, add_running_columns
from lakesmelt.operators.skew import build_join_condition, lookup, get_min_hot_rows
from lakesmelt.operators.tally import Tally
from lakesmelt.scratch import materialized
from lakesmelt.settings import Settings, as_list

logger = logging.getLogger(__name__)

# For each histogram row: the cumulative count within its group, and the group's total count.
_RUNNING_COUNTS = (
    RunningColumn("_reached", "sum", "_copies"),
    RunningColumn("_size", "sum", "_copies", scope="group"),
)

# Approximate relative width of a bin. Affects how much data is sorted, never the result.
_BIN_WIDTH = 0.05

# Ten orders of magnitude span about 500 bins, so groups with fewer values than this gain little.
_MIN_VALUES_FOR_BINNING = 1_000


def aggregate(
    rows: DataFrame,
    group_by: ColumnNames = None,
    metrics: Iterable[Settings] | None = None,
    touched_by: str | None = None,
) -> DataFrame:
    """Return one row per group, with a column for each `{name, expr}` metric.

    `expr` is any Spark SQL aggregate. A metric with a `percentile` between 0 and 1 instead computes
    that exact percentile of `expr`; prefer it to SQL's `percentile`, which collects all values of a
    group in one task. Incomplete metrics are skipped. If there are no group columns or no metrics,
    the input is returned unchanged.

    `touched_by` is a predicate selecting the new rows of an incremental refresh. Only groups with
    a matching row are returned, each recomputed over all of its rows.
    """
    keys = as_list(group_by)
    metrics = list(metrics or [])
    if not keys or not metrics:
        return rows
    valid_metrics = _get_valid_metrics(metrics)
    agg_exprs = [F.bool_or(F.expr(touched_by or "true")).alias("_is_touched")]
    percentiles: dict[str, dict[str, float]] = defaultdict(dict)
    for metric in valid_metrics:
        if "percentile" in metric:
            percentiles[metric["expr"]][metric["name"]] = metric["percentile"]
        else:
            agg_exprs.append(F.expr(metric["expr"]).alias(metric["name"]))

    if touched_by:
        rows = _filter_affected_groups(rows, keys, touched_by)
    agg_df = rows.groupBy(*_resolve_group_columns(rows, keys)).agg(*agg_exprs)
    if touched_by:
        agg_df = agg_df.filter("_is_touched")
    key_names = agg_df.columns[: len(keys)]
    for value_expr, fractions in percentiles.items():
        percentiles_df = exact_percentiles(rows, keys, F.expr(value_expr), fractions)
        agg_df = lookup(
            agg_df, percentiles_df, key_names, nulls_match=True, max_key_rows=1
        )
    return select_columns(
        agg_df, [*key_names, *(metric["name"] for metric in valid_metrics)]
    )


def _get_valid_metrics(metrics: Sequence[Settings]) -> list[Settings]:
    valid_metrics = [
        metric for metric in metrics if metric.get("name") and metric.get("expr")
    ]
    if not valid_metrics:
        raise ConfigError("No metric has both a name and an expression.")
    if len(valid_metrics) < len(metrics):
        logger.warning(
            "Skipped %d incomplete metric(s).", len(metrics) - len(valid_metrics)
        )
    return valid_metrics


def _filter_affected_groups(
    rows: DataFrame, keys: Sequence[str], touched_by: str
) -> DataFrame:
    """Prune unaffected groups before the shuffle if the affected keys fit in a broadcast."""
    columns = get_existing_columns(rows, keys)
    key_filter = KeyFilter.of(rows.filter(touched_by), columns) if columns else None
    return key_filter.candidates(rows) if key_filter else rows


def _resolve_group_columns(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Quote keys that name a column; treat the rest as nested field paths such as `device.kind`."""
    return [quoted(key) if key in rows.columns else key for key in keys]


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: Column, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated percentiles of `value` for each group with non-null values.

    Rows are aggregated into a histogram of distinct values. Cumulative counts give each value's
    ranks in the sorted group, which locate the values on either side of each percentile. For
    high-cardinality numeric data, values far from every percentile are binned before the sort.
    """
    percentile_exprs = [
        _interpolate_percentile(fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    histogram = (
        rows.filter(value.isNotNull())
        .groupBy(*_resolve_group_columns(rows, keys), value.alias("_value"))
        .agg(F.count("*").alias("_copies"))
    )
    key_names = histogram.columns[: len(keys)]
    counters = Tally()
    group_count = F.approx_count_distinct(struct_of(key_names))
    histogram, row_count = materialized(
        counters.watch(histogram, "groups", group_count)
    )
    threshold = max(
        get_min_hot_rows(rows.sparkSession),
        _MIN_VALUES_FOR_BINNING * counters.totals()["groups"],
    )
    if row_count > threshold and isinstance(
        histogram.schema["_value"].dataType, NumericType
    ):
        histogram, row_count = materialized(
            _coarsen_histogram(histogram, key_names, fractions.values())
        )
    cumulative_df = add_running_columns(
        histogram, key_names, "_value", _RUNNING_COUNTS, max_key_rows=row_count
    )
    return cumulative_df.groupBy(*map(quoted, key_names)).agg(*percentile_exprs)


def _coarsen_histogram(
    histogram: DataFrame, keys: Sequence[str], fractions: Iterable[float]
) -> DataFrame:
    """Return a smaller histogram that preserves the requested percentiles.

    Values are assigned to ordered log-scale bins, which bounds the number of bins per group. Bins
    containing a value adjacent to a percentile keep their rows; every other bin becomes one row.
    """
    bin_id = F.signum("_value") * F.rint(
        F.log1p(F.abs(F.col("_value").cast("double"))) / _BIN_WIDTH
    )
    binned_df = histogram.withColumn("_band", bin_id)
    bin_counts = binned_df.groupBy(*map(quoted, keys), "_band").agg(
        F.min("_value").alias("_value"), F.sum("_copies").alias("_copies")
    )
    window = Window.partitionBy(*map(quoted, keys)).orderBy("_band")
    cumulative_df = bin_counts.withColumns(
        {count.name: count.over(window) for count in _RUNNING_COUNTS}
    )
    start = F.col("_reached") - F.col("_copies")
    end = F.col("_reached")
    positions = map(_percentile_position, fractions)
    is_near = any_of((start <= F.ceil(pos)) & (F.floor(pos) < end) for pos in positions)
    flagged_bins = materialized(
        cumulative_df.select(*map(quoted, binned_df.columns), is_near.alias("_near"))
    ).rows

    join_condition = build_join_condition([*keys, "_band"], nulls_match=True)
    detail_df = (
        binned_df.alias("l")
        .join(flagged_bins.filter("_near").alias("r"), join_condition)
        .select("l.*")
    )
    return detail_df.union(flagged_bins.filter("NOT _near").drop("_near")).drop("_band")


def _percentile_position(fraction: float) -> Column:
    return (F.col("_size") - 1) * F.lit(Decimal(str(fraction)))


def _interpolate_percentile(fraction: float) -> Column:
    if not 0 <= fraction <= 1:
        raise ConfigError(f"A percentile lies between 0 and 1, unlike {fraction}.")

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("_reached") > index, F.col("_value"))).cast("double")

    position = _percentile_position(fraction)
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position)).cast("double")
