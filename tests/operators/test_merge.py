"""Tests for merges, checked against a nested-loop reference implementation."""

from unittest.mock import patch

import pytest

from lakesmelt import ConfigError, Merge
from lakesmelt.operators.changes import diff_snapshots
from lakesmelt.operators.merge import MergeJoin
from lakesmelt.scratch import materialized
from tests.support import assert_rows_equal, frame

SCHEMA = "k int, v int"
TARGET_ROWS = (
    [(1, n % 7) for n in range(60)]
    + [(n, n) for n in range(2, 9)]
    + [(None, 1), (2, None)]
)
SOURCE_ROWS = [(1, 3), (2, 9), (3, None), (None, 5), (20, 1), (21, 2)]


def same_key(tgt, src):
    return tgt[0] is not None and tgt[0] == src[0]


def is_greater(tgt, src):
    return None not in (tgt[1], src[1]) and src[1] > tgt[1]


# Each case is (merge spec, match predicate, update function for a matched row).
CASES = {
    "upsert": (Merge(["k"]), same_key, lambda tgt, src: src),
    "nulls match": (
        Merge(["k"], nulls_match=True),
        lambda t, s: t[0] == s[0],
        lambda t, s: s,
    ),
    "insert only": (Merge(["k"], update=None), same_key, lambda tgt, src: tgt),
    "conditional sum": (
        Merge(
            ["k"],
            update={"V": "tgt.v + src.v"},
            update_condition="src.v > tgt.v",
            insert=None,
        ),
        same_key,
        lambda tgt, src: (tgt[0], tgt[1] + src[1]) if is_greater(tgt, src) else tgt,
    ),
    "range": (
        Merge(condition="src.k = tgt.k AND tgt.v < src.v"),
        lambda tgt, src: same_key(tgt, src) and is_greater(tgt, src),
        lambda tgt, src: src,
    ),
    "no equality": (
        Merge(condition="tgt.k BETWEEN src.k AND src.k OR false"),
        same_key,
        lambda tgt, src: src,
    ),
}


def reference_merge(source_rows, merge, matches, apply_update):
    merged_rows = [
        next((apply_update(t, s) for s in source_rows if matches(t, s)), t)
        for t in TARGET_ROWS
    ]
    return merged_rows + [
        s
        for s in source_rows
        if merge.insert and not any(matches(t, s) for t in TARGET_ROWS)
    ]


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("known", ["nothing", "counts", "fits a broadcast"])
def test_merge_matches_reference_implementation(spark, large_cluster, case, known):
    sizes_known = known != "nothing"
    size_hints = (
        (len(TARGET_ROWS), len(SOURCE_ROWS), known == "fits a broadcast")
        if sizes_known
        else ()
    )
    input_dfs = frame(spark, SCHEMA, *TARGET_ROWS), frame(spark, SCHEMA, *SOURCE_ROWS)
    join = MergeJoin(*input_dfs, CASES[case][0], *size_hints)
    assert join.ambiguous_matches() is None
    assert bool(join.key_filter) == (sizes_known and case != "no equality")
    assert_rows_equal(join.merged(), reference_merge(SOURCE_ROWS, *CASES[case]))


def test_unmatched_duplicate_source_rows_are_all_inserted(spark, large_cluster):
    source_rows = SOURCE_ROWS + [(20, 1), (None, 5)] * 20
    join = MergeJoin(
        frame(spark, SCHEMA, *TARGET_ROWS),
        frame(spark, SCHEMA, *source_rows),
        Merge(["k"]),
    )
    assert join.ambiguous_matches() is None
    assert_rows_equal(join.merged(), reference_merge(source_rows, *CASES["upsert"]))


def test_ambiguous_matches_are_reported_once_per_key(spark):
    source_df = frame(spark, SCHEMA, *SOURCE_ROWS, (1, 3), (1, 4), (20, 1))
    join = MergeJoin(frame(spark, SCHEMA, *TARGET_ROWS), source_df, Merge(["k"]))
    assert_rows_equal(join.ambiguous_matches(), [(1, 3)])


def test_latest_rows_preserves_null_key_rows(spark):
    source_df = frame(spark, SCHEMA, (1, 1), (1, 2), (None, 1), (None, 2))
    assert_rows_equal(
        Merge(["k"], latest_by=["v"]).latest_rows(source_df),
        [(1, 2), (None, 1), (None, 2)],
    )


@pytest.mark.parametrize(
    ("condition", "columns"),
    [
        (
            "tgt.a = src.a and src.b=tgt.b AND tgt.c > src.c",
            [("a", "a", False), ("b", "b", False)],
        ),
        ("((tgt.id = src.id))", [("id", "id", False)]),
        ("tgt.id <=> src.id", [("id", "id", True)]),
        ("src.`cust id` = tgt.id", [("id", "cust id", False)]),
        (
            "(tgt.id = src.id) AND (src.op = 'U) OR' OR false) -- or",
            [("id", "id", False)],
        ),
        ("tgt.t BETWEEN src.start AND src.end AND tgt.a = src.a", [("a", "a", False)]),
        ("tgt.a = src.a AND tgt.b = src.b OR true", []),
        ("tgt.a = tgt.a AND NOT tgt.d = src.d AND NOT (true AND tgt.e = src.e)", []),
        ("CASE WHEN true AND tgt.a = src.a AND true THEN false ELSE true END", []),
    ],
)
def test_only_top_level_equality_conjuncts_are_join_keys(condition, columns):
    assert Merge(condition=condition).equal_columns == columns


def test_join_keys_with_different_names_are_salted_and_filtered(spark, large_cluster):
    assignments = {"k": "src.id", "v": "src.v"}
    merge = Merge(
        condition="(tgt.k <=> src.id)", update=assignments, insert=assignments
    )
    input_dfs = frame(spark, SCHEMA, *TARGET_ROWS), frame(
        spark, "id int, v int", *SOURCE_ROWS
    )
    join = MergeJoin(*input_dfs, merge, len(TARGET_ROWS), len(SOURCE_ROWS))
    assert join.key_filter and join.ambiguous_matches() is None
    assert_rows_equal(
        join.merged(), reference_merge(SOURCE_ROWS, *CASES["nulls match"])
    )


@pytest.mark.parametrize("is_small", [False, True])
def test_non_equi_merge_never_broadcasts_target(spark, large_cluster, capsys, is_small):
    def explain_and_materialize(df):
        df.explain()
        return materialized(df)

    target_df = frame(spark, SCHEMA, *TARGET_ROWS)
    source_df = frame(spark, SCHEMA, *SOURCE_ROWS)
    merge = Merge(condition="tgt.k = src.k OR tgt.v = src.v", update=None)
    with patch("lakesmelt.operators.merge.materialized", explain_and_materialize):
        MergeJoin(
            target_df, source_df, merge, broadcasts_source=is_small
        ).merged().explain()
    plans = capsys.readouterr().out
    assert (
        plans.count("BroadcastExchange") == plans.count("BuildRight, Inner") == is_small
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {},
        {"keys": ["k"], "update": None, "insert": None},
        {"keys": ["k"], "update": "everything"},
        {"condition": "tgt.k > src.k", "latest_by": ["v"]},
    ],
)
def test_invalid_merge_raises_config_error(arguments):
    with pytest.raises(ConfigError):
        Merge(**arguments)


def test_change_feed_is_restricted_to_source_keys(spark):
    before_df = frame(spark, SCHEMA, (1, 1), (2, 1))
    after_df = frame(spark, SCHEMA, (1, 2), (2, 2))
    changes_df = diff_snapshots(before_df, after_df, ["k"], frame(spark, "k int", 1))
    assert_rows_equal(changes_df.select("k", "change_type"), [(1, "update")])
