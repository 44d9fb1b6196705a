"""Tests for incremental deliveries and crash recovery. The card numbers are synthetic test data."""

from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from lakesmelt import Run, Table
from lakesmelt.streaming.deliveries import deliver_new_rows
from tests.support import assert_rows_equal, frame


@pytest.mark.parametrize("is_entered", [False, True])
def test_failed_delivery_publishes_nothing_and_restart_delivers_exactly_once(
    spark, lake, tmp_path, is_entered
):
    config = {
        "source": {"type": "table", "properties": {"table": "silver.t"}},
        "security": {"masking": [{"column": "card", "mask": "last_four"}]},
        "export": {"path": tmp_path / "out"},
    }
    lake.table("silver.t").append(frame(spark, "card string", "111111"))
    original_append = Table.append

    def failing_append(*args):
        if is_entered:
            original_append(*args)
        raise OSError("stopped")

    with patch.object(Table, "append", failing_append), pytest.raises(
        StreamingQueryException
    ):
        deliver_new_rows(lake, config, Run("e1"), tmp_path / "progress")
    assert not list(tmp_path.glob("out/[!_]*"))
    for run_id in ("e2", "e3"):
        deliver_new_rows(lake, config, Run(run_id), tmp_path / "progress")
    (export_dir,) = tmp_path.glob("out/[!_]*")
    assert_rows_equal(spark.read.csv(str(export_dir), header=True), [("**1111",)])


def make_export_config(tmp_path):
    source = {"type": "table", "properties": {"table": "silver.t"}}
    return {"source": source, "export": {"path": tmp_path / "out"}}


def next_stage_id(spark):
    probe_rdd = spark.sparkContext.parallelize([0], 1)
    return probe_rdd.map(lambda _: TaskContext.get().stageId()).first()


def test_delivery_runs_one_stage_in_addition_to_file_and_ledger_writes(
    spark, lake, tmp_path
):
    lake.table("silver.t").append(spark.range(40, numPartitions=4))
    start_stage_id = next_stage_id(spark)
    deliver_new_rows(
        lake, make_export_config(tmp_path), Run("e1"), tmp_path / "progress"
    )
    assert next_stage_id(spark) - start_stage_id - 1 == 3
    assert spark.read.csv(str(tmp_path / "out/000000-e1"), header=True).count() == 40


def test_delivery_skips_empty_files_and_preserves_null_and_duplicate_rows(
    spark, lake, tmp_path
):
    table = lake.table("silver.t")
    schema = "id string, memo string"
    table.append(frame(spark, schema))
    deliver_new_rows(
        lake, make_export_config(tmp_path), Run("e1"), tmp_path / "progress"
    )
    assert not (tmp_path / "out").exists()

    rows = [(None, None), ("1", None), ("1", None), (None, "a")]
    for batch in ([], [], rows, []):
        table.append(frame(spark, schema, *batch))
    deliver_new_rows(
        lake, make_export_config(tmp_path), Run("e2"), tmp_path / "progress"
    )
    (export_dir,) = tmp_path.glob("out/*")
    assert_rows_equal(spark.read.csv(str(export_dir), header=True), rows)


def test_concurrent_deliveries_publish_only_committed_output(spark, lake, tmp_path):
    lake.table("silver.t").append(spark.range(1))
    (tmp_path / "out/_rival").mkdir(parents=True)
    original_append = Table.append

    def append_after_concurrent_commit(ledger, entry_df, write_id):
        original_append(
            ledger,
            entry_df.selectExpr("'_rival' AS draft", "'000000-e0' AS folder"),
            write_id,
        )
        return original_append(ledger, entry_df, write_id)

    with patch.object(Table, "append", append_after_concurrent_commit):
        deliver_new_rows(
            lake, make_export_config(tmp_path), Run("e1"), tmp_path / "progress"
        )
    assert [export_dir.name for export_dir in tmp_path.glob("out/[!_]*")] == [
        "000000-e0"
    ]
