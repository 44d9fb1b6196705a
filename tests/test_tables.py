"""Tests for table writes: schema evolution, recovery, concurrency, masking and partitioning."""

from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from lakesmelt import AmbiguousMergeError, ConfigError, Lake, Merge, MergeError, Retry
from lakesmelt.operators.skew import MIN_ROWS_SETTING
from lakesmelt.session import run_concurrently, session_settings
from lakesmelt.tables.catalog import CatalogEntry
from tests.support import assert_rows_equal, frame, stopped_at

UPSERT = Merge(["k"])
ADD_UP = Merge(["k"], update={"v": "tgt.v + src.v"})
NO_WAIT_RETRY = Retry(tries=3, min_wait=0, max_wait=0)

# Write function and expected rows for each mode, given target row (1, 1) and source row (1, 2).
WRITE_CASES = {
    "append": (lambda table, df: table.append(df, "w/1"), [(1, 1), (1, 2)]),
    "overwrite": (lambda table, df: table.overwrite(df, "w/1"), [(1, 2)]),
    "merge": (lambda table, df: table.merge(df, ADD_UP, "w/1"), [(1, 3)]),
}


@pytest.fixture
def pairs(spark):
    return partial(frame, spark, "k int, v int")


@pytest.fixture
def table(lake, pairs):
    table = lake.table("lake.silver.t")
    table.append(pairs((1, 1)))
    return table


def reopen_lake(lake):
    """Return a new Lake on the same storage to simulate a separate process."""
    return Lake(lake.spark, lake.root, lake.landing, lake.prefix)


def test_table_and_properties_are_visible_in_spark_sql(spark, lake, table, pairs):
    table.overwrite(pairs((2, 2)))
    name = lake.sql_name(table.name)
    assert_rows_equal(spark.sql(f"SELECT * FROM {name}"), [(2, 2)])
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())["lake.appendOnly"]
        == "false"
    )


def test_schema_evolution_adds_columns_and_nested_fields(spark, lake):
    table = lake.table("t", properties={"steward": "it's ${ours}"})
    table.append(frame(spark, "k bigint, s struct<a: int>", (1, {"a": 1})))
    lake.table("t").append(
        frame(spark, "`n.o` int, s struct<b: int>, K int", (5, {"b": 2}, 2))
    )
    assert table.read().columns == ["k", "s", "n.o"]
    assert_rows_equal(table.read(), [(1, (1, None), None), (2, (None, 2), 5)])
    assert table.properties()["steward"] == "it's ${ours}"


def test_append_rejects_incompatible_type(spark, table):
    with pytest.raises(AnalysisException):
        table.append(frame(spark, "k string", "one"))


@pytest.mark.parametrize("kind", WRITE_CASES)
def test_write_rejects_lossy_cast(spark, table, kind):
    with pytest.raises(
        (PySparkException, MergeError), match="does not fit the stored type"
    ):
        WRITE_CASES[kind][0](table, frame(spark, "k int, v double", (1, 19.99)))
    WRITE_CASES[kind][0](table, frame(spark, "k int, v double", (1, 2.0)))
    assert_rows_equal(table.read(), WRITE_CASES[kind][1])


def test_append_rejects_lossy_cast_in_nested_field(spark, lake):
    lake.table("t").append(
        spark.sql("SELECT array(named_struct('m', map('a', 1))) AS v")
    )
    with pytest.raises(PySparkException, match="does not fit the stored type"):
        lake.table("t").append(
            spark.sql("SELECT array(named_struct('m', map('a', 1.5))) AS v")
        )


@pytest.mark.parametrize("kind", WRITE_CASES)
def test_task_failure_leaves_table_unchanged(spark, table, kind):
    df = spark.range(8).selectExpr(
        "INT(id) AS k", "IF(id < 7, 0, raise_error('lost')) AS v"
    )
    with pytest.raises((PySparkException, MergeError)):
        WRITE_CASES[kind][0](table, df)
    assert_rows_equal(table.read(), [(1, 1)])
    assert not table.holds("w/1")


@pytest.mark.parametrize("kind", WRITE_CASES)
@pytest.mark.parametrize(("owner", "step"), [(CatalogEntry, "_move_files")])
def test_retry_of_interrupted_write_is_idempotent(
    lake, table, pairs, kind, owner, step
):
    write_fn, expected = WRITE_CASES[kind]
    with stopped_at(owner, step, lambda *_: True):
        write_fn(table, pairs((1, 2)))
    assert_rows_equal(lake.spark.table(table.entry.name), [(1, 1)])
    reopened_table = reopen_lake(lake).table(table.name)
    assert write_fn(reopened_table, pairs((1, 2))).is_replay == (step != "claim")
    assert_rows_equal(reopened_table.read(), expected)


def test_read_back_returns_only_rows_from_that_write(lake, pairs):
    table = lake.table("t")
    first_write = table.append(pairs((1, 1)))
    second_write = table.append(pairs((2, 2)))
    assert_rows_equal(first_write.read_back(), [(1, 1)])
    assert_rows_equal(second_write.read_back(), [(2, 2)])


def test_concurrent_writes_do_not_lose_updates(spark, lake, table, pairs):
    writers = [reopen_lake(lake).table(table.name) for _ in range(5)]
    retry = Retry(10, 0, 0.05)
    merges = [
        partial(writer.merge, pairs((1, 10)), ADD_UP, retry=retry)
        for writer in writers[:3]
    ]
    appends = [partial(writer.append, pairs((2, 2))) for writer in writers[3:]]
    run_concurrently(spark, merges + appends)
    assert_rows_equal(table.read(), [(1, 31), (2, 2), (2, 2)])


def test_non_retryable_merge_errors_fail_fast(table, pairs):
    with pytest.raises(MergeError, match="after 1 attempt"):
        table.merge(pairs((1, 2)), Merge(["k"], update={"v": "src.absent"}))
    with pytest.raises(AmbiguousMergeError) as exc_info:
        table.merge(pairs((1, 2), (1, 2)), UPSERT)
    assert_rows_equal(exc_info.value.matches, [(1, 2)])
    assert_rows_equal(table.read(), [(1, 1)])


def test_merge_with_empty_source_is_noop(lake, table, pairs):
    files = table.read().inputFiles()
    assert table.merge(pairs(), UPSERT) is None and table.read().inputFiles() == files
    assert lake.table("new").merge(pairs(), UPSERT) is None and not lake.exists("new")


def test_insert_only_merge_does_not_rewrite_files(table, pairs):
    files = set(table.read().inputFiles())
    table.merge(pairs((1, 2), (2, 2)), Merge(["k"], update=None))
    assert files < set(table.read().inputFiles())
    assert_rows_equal(table.read(), [(1, 1), (2, 2)])


def test_masks_persist_across_writes_and_merge_uses_unmasked_values(spark, lake):
    lake.table("t").append(frame(spark, "k string, v int", ("123456", 1)))
    lake.table("t", {"k": "last_four"}).apply_masks()
    table = reopen_lake(lake).table("t")
    table.merge(
        frame(spark, "k string, v int, w int", ("123456", 2, 3), ("993456", 4, 5)),
        UPSERT,
    )
    assert_rows_equal(
        spark.table(lake.sql_name("t")), [("**3456", 2, 3), ("**3456", 4, 5)]
    )
    assert_rows_equal(table.read_unmasked().select("k"), [("123456",), ("993456",)])


def test_table_is_reregistered_when_missing_from_catalog(spark, lake, pairs):
    table = lake.table("t", {"v": "redact"}, partition_by="k")
    table.append(pairs((1, 1), (None, 2)))
    spark.sql(f"DROP VIEW {lake.prefix}default.t")
    spark.sql(f"DROP TABLE {lake.prefix}default.t_unmasked")
    assert_rows_equal(
        reopen_lake(lake).read("t"), [(1, "REDACTED"), (None, "REDACTED")]
    )


def test_only_affected_partitions_are_rewritten(spark, lake):
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    create_df = partial(frame, spark, "k int, v int, day date")
    table = lake.table("t", partition_by="day")
    table.append(create_df((1, 1, day1), (2, 1, day2), (3, 1, None)))
    unaffected_files = {file for file in table.read().inputFiles() if str(day1) in file}
    table.merge(
        create_df((2, 5, day2), (3, 5, None)), Merge(["day", "k"], nulls_match=True)
    )
    files_before_append = set(table.read().inputFiles())
    write_result = table.append(create_df((4, 1, day2), (5, 1, day3)))
    assert_rows_equal(write_result.read_back(), [(4, 1, day2), (5, 1, day3)])
    assert files_before_append < set(table.read().inputFiles())
    assert unaffected_files and unaffected_files < set(table.read().inputFiles())
    assert_rows_equal(
        table.read(),
        [(1, 1, day1), (2, 5, day2), (3, 5, None), (4, 1, day2), (5, 1, day3)],
    )
    table.overwrite(table.read().filter(F.col("day") == day2))
    assert_rows_equal(table.read(), [(2, 5, day2), (4, 1, day2)])


@pytest.mark.parametrize("min_rows", ["1", "1000"])
def test_merge_can_move_row_to_another_partition(spark, lake, pairs, min_rows):
    table = lake.table("t", partition_by="v")
    other_rows = [(k, 9) for k in range(2, 9)]
    table.append(pairs((1, 1), *other_rows))
    with session_settings(spark, {MIN_ROWS_SETTING: min_rows}):
        write_result = table.merge(pairs((1, 2)), UPSERT)
    assert write_result.row_count == (1 if min_rows == "1" else 8)
    assert_rows_equal(table.read(), [(1, 2), *other_rows])


def test_compaction_reduces_file_count_and_preserves_rows(table, pairs):
    table.append(pairs((2, 2), (3, 3)))
    table.compact()
    assert len(table.read().inputFiles()) == 1 and len(table.unused_folders()) == 1
    assert_rows_equal(table.read(), [(1, 1), (2, 2), (3, 3)])


def test_sync_properties_updates_only_differing_values(lake, table):
    drifted_properties = {"lake.appendOnly": " 'FALSE' ", "lake.minReaderVersion": "2"}
    table.entry.set_properties(drifted_properties)
    assert table.sync_properties() == {"lake.minReaderVersion": "3"}
    assert table.sync_properties() == {}
    with pytest.raises(ConfigError, match="does not exist"):
        lake.table("absent").sync_properties()


def test_attached_table_is_read_only(lake, pairs, tmp_path):
    pairs((1, 1)).write.parquet(str(tmp_path / "theirs"))
    lake.attach("lake.bronze.theirs", tmp_path / "theirs")
    with pytest.raises(ConfigError, match="read-only"):
        lake.table("lake.bronze.theirs").overwrite(pairs((2, 2)))
    assert_rows_equal(lake.read("lake.bronze.theirs"), [(1, 1)])


def test_managed_table_on_object_store_is_rejected_before_write(spark, lake, pairs):
    with pytest.raises(ConfigError, match="atomic folder renames"):
        Lake(spark, replace(lake.root, scheme="s3a")).table("t").append(pairs((1, 1)))


@pytest.mark.parametrize("name", ["../escape", "a.b.c.d", "a b", ""])
def test_invalid_table_name_is_rejected(lake, name):
    with pytest.raises(ConfigError):
        lake.table(name)
