"""Tests for skew handling: a hot key must not change results or overload a single task."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakesmelt.operators import graph
from lakesmelt.operators.key_filter import MAX_KEYS_SETTING, KeyFilter
from lakesmelt.operators.running import RunningColumn, add_running_columns
from lakesmelt.operators.skew import (
    MIN_ROWS_SETTING,
    filter_by_subqueries,
    find_hot_keys,
    lookup,
)
from lakesmelt.session import session_settings
from tests.odd_rows import DST_GAP_TIME
from tests.support import assert_rows_equal, frame, max_partition_fraction

pytestmark = pytest.mark.usefixtures("large_cluster")

RUNNING_COLUMNS = [
    RunningColumn("so_far", "sum", "v"),
    RunningColumn("least", "min", "v"),
    RunningColumn("greatest", "max", "v"),
    RunningColumn("seen", "count", "v"),
    RunningColumn("place", "rank"),
    RunningColumn("size", "count", scope="group"),
]


def make_skewed_df(spark, hot_key):
    """Return 3,000 rows in 24 partitions, with `k` set to `hot_key` in two thirds of the rows."""
    key = F.when(F.col("id") % 3 > 0, hot_key).otherwise(F.col("id"))
    return spark.range(0, 3000, 1, 24).withColumn("k", key)


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not find_hot_keys(spark.range(3000).selectExpr("id % 100 AS k"), ["k"])


@pytest.mark.parametrize("hot_key", [1, None])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_distributes_hot_key_across_partitions(spark, hot_key, nulls_match):
    labels = {1: "hot", 3: "cold", None: "null"}
    df = make_skewed_df(spark, hot_key)
    lookup_df = frame(spark, "k bigint, label string", *labels.items())
    joined_df = lookup(df, lookup_df, ["k"], nulls_match=nulls_match)
    labels |= {} if nulls_match else {None: None}
    assert_rows_equal(joined_df, [(*row, labels.get(row.k)) for row in df.collect()])
    assert max_partition_fraction(joined_df) < 0.3


def test_lookup_matches_join_keys_of_different_types(spark):
    lookup_df = frame(spark, "k int, label string", (1, "hot"))
    assert lookup(make_skewed_df(spark, 1), lookup_df, ["k"], "inner").count() == 2000


@pytest.mark.parametrize("hot_key", [1, None])
def test_subquery_filter_distributes_hot_key_across_partitions(spark, hot_key):
    df = make_skewed_df(spark, hot_key)
    predicate = "NOT EXISTS (SELECT 1 FROM range(2, 99) AS other(n) WHERE n = k)"
    filtered_df = filter_by_subqueries(df, [predicate])
    assert_rows_equal(filtered_df, df.filter(predicate))
    assert (
        max_partition_fraction(filtered_df)
        < 0.3
        < max_partition_fraction(df.filter(predicate))
    )
    assert (
        spark.read.parquet(*filtered_df.inputFiles()).count()
        == df.select("k").distinct().count()
    )


@pytest.mark.parametrize("order", ["id", "7", "BIGINT(NULL)"])
def test_skewed_group_is_ranked_across_partitions_even_when_all_rows_tie(spark, order):
    df = make_skewed_df(spark, 1).withColumn("at", F.expr(order))
    ranked_df = add_running_columns(df, "k", "at", [RunningColumn("place", "rank")])
    assert max_partition_fraction(ranked_df) < 0.3


@pytest.mark.parametrize("keys", [["k"], []])
def test_running_columns_match_reference_implementation(spark, keys):
    choice = random.Random(4).choice
    timestamps = [
        DST_GAP_TIME + timedelta(microseconds=n) for n in [*range(60), *[30] * 30]
    ]
    rows = [
        (
            choice([None] * 9 + [1] * 6 + [2]),
            choice([*timestamps, None]),
            choice([None, Decimal(n - 99)]),
        )
        for n in range(300)
    ] + [(3, None, None)]

    def compute_expected_row(key, current_ts, value):
        def sort_key(ts):
            return (ts is not None, ts or DST_GAP_TIME)

        group = [row for row in rows if row[0] == key or not keys]
        values = [
            v
            for _, ts, v in group
            if sort_key(ts) <= sort_key(current_ts) and v is not None
        ]
        aggregates = (sum(values), min(values), max(values)) if values else (None,) * 3
        rank = 1 + sum(sort_key(ts) < sort_key(current_ts) for _, ts, _ in group)
        return key, current_ts, value, *aggregates, len(values), rank, len(group)

    df = frame(spark, "k int, at timestamp_ntz, v decimal(12,2)", *rows)
    result_df = add_running_columns(df, keys, "at", RUNNING_COLUMNS)
    assert_rows_equal(result_df, [compute_expected_row(*row) for row in rows])
    assert dict(result_df.dtypes)["so_far"] == "decimal(22,2)"


@pytest.mark.parametrize(
    "order", ["concat('n', id % 700)", "struct(id % 7, string(id))"]
)
def test_skewed_group_supports_string_and_struct_order_columns(spark, order):
    df = make_skewed_df(spark, 1).withColumn("at", F.expr(order))
    ranked_df = add_running_columns(df, "k", "at", [RunningColumn("place", "rank")])
    assert_rows_equal(
        ranked_df, df.selectExpr("*", "rank() OVER (PARTITION BY k ORDER BY at)")
    )
    assert max_partition_fraction(ranked_df) < 0.3


def test_subquery_filter_can_reference_outer_table_alias(spark):
    df = make_skewed_df(spark, 1).alias("txns")
    predicate = "EXISTS (SELECT 1 FROM range(1, 99) AS r(k) WHERE r.k = txns.k)"
    assert_rows_equal(filter_by_subqueries(df, [predicate]), df.filter(predicate))


def test_path_join_distributes_hub_node_across_partitions(spark):
    hub_edges_expr = "stack(2, id, 0L, 0L, -id) AS (origin, target)"
    edges_df = spark.range(1, 151).selectExpr(hub_edges_expr, "1 AS hops")
    settings = {
        MIN_ROWS_SETTING: "20000",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with session_settings(spark, settings):
        paths_df = graph._extend_paths(
            edges_df, edges_df, graph._find_hot_nodes(edges_df, edges_df, 300**2)
        )
        assert paths_df.count() == 150**2 and max_partition_fraction(paths_df) < 0.25


def test_key_filter_is_skipped_above_broadcast_limit(spark):
    with session_settings(spark, {MAX_KEYS_SETTING: "2"}):
        assert KeyFilter.of(frame(spark, "k int", 1, 1, 2), ["k"])
        assert KeyFilter.of(frame(spark, "k int", 1, 2, 3), ["k"]) is None
