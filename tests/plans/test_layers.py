"""Tests for layer runs and chains, covering table output, auditing and failure handling.

The card numbers and the secret are synthetic test data.
"""

import json
from unittest.mock import patch

import pytest

from lakesmelt import (
    ConfigError,
    Run,
    Table,
    load_config,
    run_bronze,
    run_chain,
    run_layer,
)
from lakesmelt.operators.lineage import LINEAGE_COLUMNS
from lakesmelt.operators.protection import SECRET_SETTING, ColumnCipher
from lakesmelt.plans.config import LayerConfig
from lakesmelt.quality.reports import read_exceptions
from lakesmelt.quality.rules import rule
from lakesmelt.session import session_settings
from tests.support import assert_rows_equal, frame, stopped_at, write_files

FILE_PROPERTIES = {
    "source_path": "in",
    "format": "csv",
    "multi_split": False,
    "options": {"header": True},
}
BRONZE_CONFIG = {
    "source": {"type": "file", "properties": FILE_PROPERTIES},
    "destination": {"table": "bronze.t"},
}
SILVER_CONFIG = {
    "source": {"type": "table", "properties": {"table": "bronze.t"}},
    "destination": {"table": "silver.t"},
}
INVALID_TRANSFORM_CONFIG = {
    "transform": {"with_columns": [{"name": "x", "expr": "absent", "required": True}]}
}
LOAD_RESULT_COLUMNS = ("records_total", "records_succeeded", "load_status")


@pytest.fixture
def landed(landing):
    write_files(
        landing, {"in/a.csv": "k,run_id\n1,x\n2,y", "in/b.csv": "k,run_id\n3,z"}
    )
    write_files(landing, {"in/empty.csv": ""})


def history(lake, *columns):
    return lake.read(lake.system.run_history).select(*columns)


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"source": None}, "lacks source"),
        ({"source": {"type": "queue"}}, "Unknown source type"),
        (
            {"source": {"type": "file", "properties": {"format": "csv"}}},
            "lacks source_path",
        ),
        (
            {
                "source": {
                    "type": "file",
                    "properties": FILE_PROPERTIES | {"format": "xls"},
                }
            },
            "supported: csv",
        ),
        ({"destination": {}}, "No target table"),
        ({"destination": {"table": "t", "mode": "upsert"}}, "Unknown write mode"),
        ({"destination": {"table": "t", "mode": "merge"}}, "needs keys"),
        ({"security": {"masking": [{"column": "k", "mask": "blur"}]}}, "Unknown mask"),
    ],
)
def test_invalid_config_raises_config_error(change, message):
    with pytest.raises(ConfigError, match=message):
        LayerConfig(BRONZE_CONFIG | change).validate()


def test_unknown_config_section_is_logged(caplog):
    LayerConfig(BRONZE_CONFIG | {"securty": {}}).validate()
    assert "'securty' is unknown" in caplog.text


def test_config_file_supports_variables_and_section_aliases(tmp_path):
    config_json = json.dumps(
        {"pipeline": {"name": "n"}, "target": {"table": "${env}.t"}}
    )
    write_files(tmp_path, {"c.json": config_json})
    config = LayerConfig(load_config(tmp_path / "c.json", {"env": "dev"}))
    assert (config.name, config.target, config.mode) == ("n", "dev.t", "append")


def test_bronze_adds_lineage_and_audits_each_file(lake, landed):
    run_bronze(lake, BRONZE_CONFIG, Run("r1", user_id="TR_loader"))
    bronze_df = lake.read("bronze.t")
    assert bronze_df.columns == ["k", "source_run_id", *LINEAGE_COLUMNS]
    assert lake.table("bronze.t").properties()["lake.enableRowTracking"] == "true"
    assert_rows_equal(
        history(lake, "source_name", *LOAD_RESULT_COLUMNS, "load_type_name"),
        [
            ("in/a.csv", 2, 2, "Success", "Pipeline"),
            ("in/b.csv", 1, 1, "Success", "Pipeline"),
        ],
    )


def test_audit_marks_partially_loaded_files_as_failed(spark, lake, landed):
    lake.table("bronze.t").append(frame(spark, "k string", "2"))
    insert_only_merge = {
        "table": "bronze.t",
        "mode": "merge",
        "merge_keys": "k",
        "update": None,
    }
    run_bronze(lake, BRONZE_CONFIG | {"destination": insert_only_merge}, Run())
    expected = [("in/a.csv", 2, 1, "Failed"), ("in/b.csv", 1, 1, "Success")]
    assert_rows_equal(history(lake, "source_name", *LOAD_RESULT_COLUMNS), expected)


def test_audit_reconciles_record_counts_per_file(lake, landing):
    write_files(landing, {"in/a.csv": "k,v\n1,x\n1,x\n,y", "in/b.csv": "k,v\n,z"})
    quality_config = {
        "rules": [rule("has_k", "is_not_null", column="k")],
        "quarantine": True,
    }
    run_bronze(
        lake,
        BRONZE_CONFIG
        | {"transform": {"deduplicate": True}, "data_quality": quality_config},
        Run(),
    )
    assert_rows_equal(
        history(
            lake,
            "source_name",
            "records_duplicate",
            "records_rejected",
            *LOAD_RESULT_COLUMNS
        ),
        [("in/a.csv", 1, 1, 3, 1, "Success"), ("in/b.csv", 0, 1, 1, 0, "Success")],
    )


def test_quality_exceptions_inherit_target_table_masks(spark, lake):
    lake.table("bronze.t").append(
        frame(spark, "k int, ssn string", (None, "111-11-2222"))
    )
    lake.table("silver.t", {"ssn": "last_four"}).append(
        frame(spark, "k int, ssn string")
    )
    rules = [rule("has_k", "is_not_null", column="k")]
    run_layer(lake, "silver", SILVER_CONFIG | {"data_quality": rules}, Run())
    assert_rows_equal(
        read_exceptions(lake, "silver.t", "ssn string").select("ssn"),
        [("***-**-2222",)],
    )


def test_history_mode_creates_scd2_version_per_change_and_is_idempotent(spark, lake):
    scd2_options = {
        "mode": "history",
        "merge_keys": "k",
        "tracked": "v",
        "effective": "day",
    }
    config = SILVER_CONFIG | {
        "destination": {"table": "silver.t", "latest_by": "v", **scd2_options}
    }
    initial_batch = [
        (1, "a", 1),
        (1, "a", 2),
        (1, "a", 3),
        (1, "b", 3),
        (2, None, 1),
        (None, "x", 1),
    ]
    for batch in (initial_batch, [(1, "a", 4), (2, None, 4)], initial_batch):
        lake.table("bronze.t").overwrite(
            frame(spark, "k int, v string, day int", *batch)
        )
        run_layer(lake, "silver", config, Run())
    assert_rows_equal(
        lake.read("silver.t"),
        [
            (1, 1, "a", 1, 3, False),
            (1, 2, "b", 3, 4, False),
            (1, 3, "a", 4, None, True),
            (2, 1, None, 1, None, True),
        ],
    )
    assert_rows_equal(history(lake, "load_status"), [("Success",)] * 3)


def test_bronze_without_files_writes_nothing(lake):
    assert run_bronze(lake, BRONZE_CONFIG, Run()) is None
    assert not lake.exists("bronze.t") and not lake.exists(lake.system.run_history)


def test_failed_bronze_run_marks_all_files_failed_and_logs_one_error(lake, landed):
    with pytest.raises(ConfigError):
        run_bronze(
            lake, BRONZE_CONFIG | INVALID_TRANSFORM_CONFIG, Run(entry_point="nightly")
        )
    assert not lake.exists("bronze.t")
    assert_rows_equal(history(lake, *LOAD_RESULT_COLUMNS), [(0, 0, "Failed")] * 3)
    (error,) = lake.read(lake.system.error_logs).collect()
    assert (error.layer, error.entry_point) == ("bronze", "nightly")
    assert error.error_type == "ConfigError"
    assert (
        "Cannot add column x" in error.error_message
        and "Traceback" in error.stack_trace
    )


def test_original_error_is_raised_when_error_logging_fails(lake):
    with patch.object(Table, "append", side_effect=OSError), pytest.raises(ConfigError):
        run_layer(lake, "silver", SILVER_CONFIG, Run())


def test_run_with_empty_input_succeeds_with_zero_counts(spark, lake):
    lake.table("bronze.t").append(frame(spark, "k int"))
    assert run_layer(
        lake, "platinum", SILVER_CONFIG, Run()
    ) is None and not lake.exists("silver.t")
    assert_rows_equal(
        history(lake, "load_stage_name", *LOAD_RESULT_COLUMNS),
        [("UnknownStage", 0, 0, "Success")],
    )


def test_silver_counts_dropped_rows_and_masks_quality_exceptions(spark, lake):
    rows = [(1, "111111"), (1, "111111"), (None, "222222")]
    lake.table("bronze.t").append(frame(spark, "k int, card string", *rows))
    config = {
        "transform": {"deduplicate": True},
        "data_quality": {
            "rules": [rule("has_k", "is_not_null", column="k")],
            "quarantine": True,
        },
        "security": {"masking": [{"column": "card", "mask": "last_four"}]},
    }
    run_layer(lake, "silver", SILVER_CONFIG | config, Run())
    assert_rows_equal(lake.read("silver.t"), [(1, "**1111")])
    assert_rows_equal(
        read_exceptions(lake, "silver.t", "card string").select("card"), [("**2222",)]
    )
    dropped_count_columns = ("records_duplicate", "records_rejected")
    assert_rows_equal(
        history(lake, *dropped_count_columns, *LOAD_RESULT_COLUMNS),
        [(1, 1, 1, 1, "Success")],
    )


def test_rules_check_plaintext_and_outputs_are_tokenized_or_encrypted(spark, lake):
    lake.table("bronze.t").append(
        frame(spark, "card string, pin string", ("1111", "x"))
    )
    rules = [
        rule("pin_is_hex", "regex_match", "warn", column="pin", regex="^[0-9A-F]+$")
    ]
    config = SILVER_CONFIG | {
        "data_quality": rules,
        "security": {"tokenize": "card", "encrypt": "pin"},
    }
    with pytest.raises(ConfigError, match=SECRET_SETTING):
        run_layer(lake, "silver", config, Run())
    with session_settings(spark, {SECRET_SETTING: "a made-up secret for a test"}):
        run_layer(lake, "silver", config, Run())
        cipher = ColumnCipher.of_session(spark)
    exceptions_df = read_exceptions(lake, "silver.t", "card string, pin string").select(
        "card", "pin"
    )
    for protected_df in (lake.read("silver.t"), exceptions_df):
        assert_rows_equal(cipher.reveal(protected_df, ["card", "pin"]), [("1111", "x")])


@pytest.mark.parametrize("mode", ["overwrite", "merge"])
def test_run_succeeds_when_all_rows_are_filtered_out(spark, lake, mode):
    lake.table("bronze.t").append(frame(spark, "k int", 1))
    config = {
        "transform": {"filters": "k < 0", "deduplicate": True},
        "data_quality": {
            "rules": [rule("has_k", "is_not_null", column="k")],
            "quarantine": True,
        },
        "destination": {
            "table": "silver.t",
            "mode": mode,
            "merge_condition": "tgt.k = src.k",
        },
    }
    run_layer(lake, "silver", SILVER_CONFIG | config, Run())
    assert_rows_equal(history(lake, *LOAD_RESULT_COLUMNS), [(0, 0, "Success")])


def test_lookup_does_not_fan_out_and_export_does_not_overwrite(spark, lake, tmp_path):
    lake.table("bronze.t").append(frame(spark, "k int", 1, 2))
    lake.table("names").append(
        frame(spark, "k int, name string, at int", (1, "b", 1), (1, "a", 2))
    )
    export_config = {"path": tmp_path / "out"}
    lookup_config = {"table": "names", "keys": "k", "columns": "name", "order_by": "at"}
    config = {
        "transform": {"lookup": lookup_config},
        "destination": {
            "table": "gold.t",
            "mode": "overwrite",
            "export": export_config,
        },
    }
    for export_dir in ("r1", "r1-2"):
        run_layer(lake, "gold", SILVER_CONFIG | config, Run("r1"))
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / "out" / export_dir)),
            [(1, "a"), (2, None)],
        )


def test_chain_stops_on_failure_and_resumes_from_failed_task(lake, landed):
    gold_task = ("gold", SILVER_CONFIG | {"destination": {"table": "gold.t"}})
    with pytest.raises(ConfigError):
        run_chain(
            lake,
            [
                ("bronze", BRONZE_CONFIG),
                ("silver", SILVER_CONFIG | INVALID_TRANSFORM_CONFIG),
                gold_task,
            ],
            Run("r1", "c1"),
        )
    assert not lake.exists("gold.t")
    tasks = [("bronze", BRONZE_CONFIG), ("silver", SILVER_CONFIG), gold_task]
    assert run_chain(lake, tasks, Run("r2", "c1")) == ["silver.t", "gold.t"]
    assert run_chain(lake, tasks, Run("r3", "c1")) == []
    assert lake.read("gold.t").count() == 3


def test_chain_loads_exactly_once_after_crash_between_write_and_audit(lake, landed):
    with stopped_at(
        Table, "append", lambda table, *_: table.name == lake.system.run_history
    ):
        run_chain(lake, [("bronze", BRONZE_CONFIG)], Run("r1", "c1"))
    run_chain(lake, [("bronze", BRONZE_CONFIG)], Run("r2", "c1"))
    assert lake.read("bronze.t").count() == 3
    assert_rows_equal(
        history(lake, *LOAD_RESULT_COLUMNS), [(2, 2, "Success"), (1, 1, "Success")]
    )
