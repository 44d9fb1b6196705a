"""Tests for writing to catalog tables created by other tools."""

from functools import partial

import pytest

from lakesmelt import AmbiguousMergeError, ConfigError, Lake, Merge, Run, run_bronze
from tests.support import assert_rows_equal, frame, write_files


@pytest.fixture
def rows(spark):
    return partial(frame, spark, "k int, v int, part string")


@pytest.fixture
def name(spark, lake, rows):
    table_name = f"spark_catalog.default.{lake.prefix}theirs"
    rows((1, 1, "a"), (2, 1, "b")).write.saveAsTable(table_name, partitionBy="part")
    spark.sql(
        f"ALTER TABLE {table_name} SET TBLPROPERTIES ('lake.appendOnly' = 'theirs')"
    )
    return table_name


def test_append_preserves_files_evolves_schema_and_is_idempotent(spark, lake, name):
    original_files = set(spark.table(name).inputFiles())
    for _ in range(2):
        lake.table(name).append(
            frame(spark, "part string, w int, k int", ("a", 9, 3)), "w1"
        )
    result_df = spark.table(name)
    assert result_df.columns == ["k", "v", "w", "part"] and original_files < set(
        result_df.inputFiles()
    )
    assert_rows_equal(
        result_df, [(1, 1, None, "a"), (2, 1, None, "b"), (3, None, 9, "a")]
    )
    assert lake.table(name).properties()["lake.appendOnly"] == "theirs"


def test_table_resolves_without_catalog_name_and_supports_self_overwrite(
    spark, lake, name
):
    table = Lake(spark, lake.root).table(name.partition(".")[2])
    table.overwrite(table.read().filter("k = 2"))
    assert_rows_equal(spark.table(name), [(2, 1, "b")])


def test_merge_on_partition_column_rewrites_only_affected_partitions(
    spark, lake, name, rows
):
    unaffected_files = {
        file for file in spark.table(name).inputFiles() if "part=b" in file
    }
    merge_result = lake.table(name).merge(
        rows((1, 5, "a"), (7, 5, "c")), Merge(["k", "part"])
    )
    assert merge_result.row_count == 3 and unaffected_files < set(
        spark.table(name).inputFiles()
    )
    lake.table(name).merge(rows((2, 6, "c")), Merge(condition="tgt.k = src.k"))
    with pytest.raises(AmbiguousMergeError):
        lake.table(name).merge(rows((2, 7, "c"), (2, 8, "c")), Merge(["k"]))
    assert_rows_equal(spark.table(name), [(1, 5, "a"), (2, 6, "c"), (7, 5, "c")])


def test_bronze_creates_and_audits_table_in_named_catalog(spark, lake, landing):
    write_files(landing, {"in/a.txt": "x\ny"})
    table_name = f"spark_catalog.default.{lake.prefix}new"
    config = {
        "source": {
            "type": "file",
            "properties": {"source_path": "in", "format": "text"},
        },
        "destination": {"table": table_name},
    }
    for _ in range(2):
        run_bronze(lake, config, Run())
    assert spark.table(table_name).count() == 4
    history_df = lake.read(lake.system.run_history)
    assert_rows_equal(
        history_df.select("records_succeeded", "load_status"), [(2, "Success")] * 2
    )


def test_masking_foreign_table_raises_config_error(lake, name):
    with pytest.raises(ConfigError, match="cannot mask"):
        lake.table(name, {"v": "redact"})
