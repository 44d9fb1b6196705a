"""Tests for deduplication, snapshot diffs, aggregation and graph reachability."""

import math
import random
from datetime import datetime
from unittest.mock import patch

import numpy as np
import pytest

from lakesmelt import ConfigError
from lakesmelt.operators.aggregate import aggregate
from lakesmelt.operators.changes import diff_snapshots
from lakesmelt.operators.duplicates import DUPLICATES_REMOVED, deduplicate
from lakesmelt.operators.graph import find_reachable_nodes, transitive_closure
from lakesmelt.operators.key_filter import MAX_KEYS_SETTING
from lakesmelt.operators.running import add_running_columns
from lakesmelt.operators.skew import MIN_ROWS_SETTING
from lakesmelt.operators.tally import Tally
from lakesmelt.session import session_settings
from tests.support import assert_rows_equal, frame

TOTAL_AGGREGATES = [{"name": "total", "expr": "sum(v)"}]


@pytest.mark.parametrize(("keep_null_keys", "null_rows"), [(False, 1), (True, 2)])
def test_deduplicate_keeps_latest_row_intact_and_counts_duplicates(
    spark, keep_null_keys, null_rows
):
    versions = [
        (1, None, "a"),
        (1, 2, None),
        (1, 1, "c"),
        (None, 1, "d"),
        (None, 1, "d"),
    ]
    df = frame(spark, "k int, at int, v string", *versions)
    counters = Tally()
    deduped_df = deduplicate(df, "k", "at", keep_null_keys, counters)
    assert_rows_equal(deduped_df, [(1, 2, None), *[(None, 1, "d")] * null_rows])
    assert counters.totals()[DUPLICATES_REMOVED] == 4 - null_rows


def test_keep_null_keys_preserves_all_null_key_rows(spark):
    timestamps = [datetime(2024, 1, 1, microsecond=micros) for micros in (1, 1, 2)]
    null_key_rows = [(1, None, ts, text) for ts in timestamps for text in ("", None)]
    df = frame(
        spark, "a int, b int, at timestamp_ntz, v string", *null_key_rows
    ).coalesce(1)
    assert_rows_equal(
        deduplicate(df, ["a", "b"], "at", keep_null_keys=True), null_key_rows
    )


def test_deduplicate_is_deterministic_without_order_column(spark):
    rows = [(1, "a"), (1, "c"), (1, None), (1, "b")]
    deduped_dfs = [
        deduplicate(frame(spark, "k int, v string", *r), "k")
        for r in (rows, rows[::-1])
    ]
    assert_rows_equal(*deduped_dfs)


def test_diff_snapshots_handles_different_schemas(spark):
    before_df = frame(spark, "k int, v int", (1, None), (2, 2), (None, 3))
    after_df = frame(
        spark, "k int, v int, w int", (1, None, None), (None, None, 1), (4, None, None)
    )
    expected = [(2, "delete", ["v"]), (None, "update", ["v", "w"]), (4, "insert", [])]
    assert_rows_equal(
        diff_snapshots(before_df, after_df, ["k"]).drop("old", "new"), expected
    )


def test_aggregate_is_noop_without_group_keys_or_metrics(spark):
    df = frame(spark, "k int, v int")
    assert aggregate(df, [], TOTAL_AGGREGATES) is df and aggregate(df, "k", []) is df


def test_aggregate_skips_incomplete_metrics_and_raises_if_none_remain(spark):
    df = frame(spark, "k int, v int")
    incomplete_metrics = [{"name": "n"}, {"expr": "count(1)"}]
    assert aggregate(df, "k", incomplete_metrics + TOTAL_AGGREGATES).columns == [
        "k",
        "total",
    ]
    with pytest.raises(ConfigError, match="No metric"):
        aggregate(df, "k", incomplete_metrics)


def test_aggregate_groups_by_nested_field(spark):
    df = frame(
        spark, "device struct<kind: string>, v int", ({"kind": "a"}, 1), (None, 2)
    )
    assert_rows_equal(
        aggregate(df, "device.kind", TOTAL_AGGREGATES), [("a", 1), (None, 2)]
    )


@pytest.mark.parametrize("max_keys", ["0", "100"])
def test_affected_groups_are_fully_recomputed(spark, max_keys):
    df = frame(spark, "k int, v int", (1, 1), (1, 10), (2, 1), (None, 1), (None, 10))
    with session_settings(spark, {MAX_KEYS_SETTING: max_keys}):
        assert_rows_equal(
            aggregate(df, "k", TOTAL_AGGREGATES, touched_by="v = 10"),
            [(1, 11), (None, 11)],
        )


def test_exact_percentiles_of_skewed_group_match_numpy(spark, large_cluster):
    randint = random.Random(3).randint
    groups = {
        "hot": [randint(-200, 200) for _ in range(500)],
        None: [4, 9],
        "one": [7],
        "none": [],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = [0, 0.29, 0.5, 1]
    metrics = [
        {"name": f"p{i}", "expr": "v", "percentile": q} for i, q in enumerate(quantiles)
    ]
    expected = [
        (key, *(np.quantile(values, quantiles).tolist() if values else [None] * 4))
        for key, values in groups.items()
    ]
    assert_rows_equal(
        aggregate(frame(spark, "k string, v int", *rows), "k", metrics), expected
    )


def get_percentiles_and_sorted_row_count(df, quantiles):
    metrics = [
        {"name": f"p{i}", "expr": "v", "percentile": q} for i, q in enumerate(quantiles)
    ]
    patch_target = "lakesmelt.operators.aggregate.add_running_columns"
    with patch(patch_target, wraps=add_running_columns) as sort_spy:
        percentiles = aggregate(df, "k", metrics).collect()
    return percentiles, sort_spy.call_args.args[0].count()


@pytest.mark.parametrize("kind", ["bigint", "decimal(12,2)", "double"])
def test_only_values_near_a_percentile_are_sorted(spark, kind):
    randint = random.Random(4).randint
    groups = {
        "wide": [randint(-5_000, 60_000) for _ in range(40_000)],
        None: [*range(-900, -400), *range(10**6, 10**6 + 500)],
        "tied": [0] * 900 + [5, 10**9],
        "": [7],
        "none": [],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = frame(spark, "k string, v int", *rows).selectExpr(
        "k", f"CAST(v AS {kind}) AS v"
    )
    quantiles = [0, 0.5, 0.95, 1]
    expected = [
        (key, *(np.quantile(values, quantiles).tolist() if values else [None] * 4))
        for key, values in groups.items()
    ]
    actual, sorted_row_count = get_percentiles_and_sorted_row_count(df, quantiles)
    assert_rows_equal(actual, expected)
    assert sorted_row_count < len(set(rows)) / 4
    assert get_percentiles_and_sorted_row_count(df.limit(0), quantiles) == ([], 0)


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (
            "double",
            [
                *range(-999, 999),
                -0.0,
                5e-324,
                1e308,
                *[math.nan, math.inf, -math.inf] * 99,
            ],
        ),
        ("bigint", [-(2**63), *range(2**62, 2**62 + 2_000 * 999, 999), 2**63 - 1]),
        ("string", [str(number) for number in range(2_000)]),
    ],
)
def test_bucketing_preserves_percentiles_of_edge_case_values(spark, kind, values):
    df = frame(spark, f"k int, v {kind}", *((None, value) for value in values))
    results = set()
    for min_rows in ("5", "1000000"):
        with session_settings(spark, {MIN_ROWS_SETTING: min_rows}):
            results.add(
                str(
                    get_percentiles_and_sorted_row_count(
                        df, [0, 0.05, 0.5, 0.91, 0.93, 1]
                    )[0]
                )
            )
    assert len(results) == 1


def test_reachability_through_hub_node_and_cycle(spark, large_cluster):
    edges = [(n, 0) for n in range(1, 12)] + [
        (0, 12),
        (12, 13),
        (13, 14),
        (14, 12),
        (14, 14),
    ]
    hops = np.full((15, 15), np.inf)
    hops[tuple(zip(*edges))] = 1
    np.fill_diagonal(hops, 0)
    for via in range(15):
        hops = np.minimum(hops, hops[:, [via]] + hops[[via], :])
    paths = [(src, dst, int(n)) for (src, dst), n in np.ndenumerate(hops) if n < np.inf]

    edges_df = frame(
        spark, "origin int, target int", *edges, *edges, (None, 1), (1, None)
    )
    assert_rows_equal(transitive_closure(edges_df), [path for path in paths if path[2]])
    origins_df = frame(spark, "origin int", *range(1, 10), 1)
    assert_rows_equal(
        find_reachable_nodes(origins_df, edges_df),
        [path for path in paths if 1 <= path[0] < 10],
    )


def test_transitive_closure_of_empty_graph_is_empty(spark):
    assert transitive_closure(frame(spark, "origin int, target int")).isEmpty()
