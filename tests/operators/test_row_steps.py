"""Tests for row-level transform steps."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from lakesmelt import ConfigError, Run, apply_steps
from lakesmelt.operators import columns, lineage
from lakesmelt.operators.casts import apply_casts
from lakesmelt.operators.inference import infer_types
from lakesmelt.operators.standardize import standardize
from lakesmelt.session import session_settings
from tests.support import assert_rows_equal, frame


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_steps_support_column_names_with_dots_and_backticks(spark):
    df = frame(spark, "a string, b string", (" 1 ", None)).toDF("x.y", "p`q")
    steps = {
        "standardize": {"trim_strings": True},
        "casts": [{"column": "x.y", "to_type": "int"}],
        "deduplicate": {"keys": "x.y"},
        "fill_nulls": {"p`q": "none"},
        "move_to_end": "x.y",
    }
    assert_rows_equal(apply_steps(df, steps), [("none", 1)])


def test_dict_steps_run_in_fixed_order_and_list_steps_in_given_order(spark):
    df = frame(spark, "a int", None)
    filter_step = {"filters": "a = 0"}
    fill_step = {"fill_nulls": {"a": 0}}
    assert apply_steps(df, filter_step | fill_step).count() == 1
    assert apply_steps(df, [filter_step, fill_step]).count() == 0


def test_unknown_step_raises_config_error(spark):
    with pytest.raises(ConfigError, match="Unknown transform step 'cast'"):
        apply_steps(frame(spark, "a int"), {"cast": []})


def test_rename_to_existing_column_raises_config_error(spark):
    with pytest.raises(ConfigError, match="the name b"):
        columns.rename_columns(frame(spark, "a int, b int"), {"a": "b"})


def test_sanitized_names_are_unique_ignoring_case(spark):
    df = frame(spark, "a int, b int, c int").toDF("My id", "my=id", "{}")
    assert columns.sanitize_names(df).columns == ["My_id", "my_id_1", "col"]


def test_invalid_column_specs_are_skipped_with_warning_unless_required(spark, caplog):
    column_specs = [
        {"name": "b", "expr": "absent + 1"},
        {"name": "c", "expr": "a +* 1"},
        {"name": "d"},
        {"name": "e", "expr": "a + 1"},
    ]
    assert columns.add_columns(frame(spark, "a int", 1), column_specs).columns == [
        "a",
        "e",
    ]
    assert caplog.text.count("Skipped column") == 3
    with pytest.raises(ConfigError, match="Cannot add column b"):
        columns.add_columns(
            frame(spark, "a int", 1), [column_specs[0] | {"required": True}]
        )


def test_standardize_skips_lineage_columns(spark):
    df = frame(spark, "name string, file_name string, n int", (" a\t ", "f.csv", 1))
    assert_rows_equal(
        standardize(df, case="upper", trim_strings="true"), [("A\t", "f.csv", 1)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_modes_are_independent_of_ansi_setting(spark, ansi):
    def cast_with_mode(mode):
        cast_spec = {"column": "a", "to_type": "decimal(5,2)", "mode": mode}
        return apply_casts(frame(spark, "a string", "1.005", "x", None), [cast_spec])

    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows_equal(
            cast_with_mode("lenient"), [(Decimal("1.01"),), (None,), (None,)]
        )
        assert_rows_equal(cast_with_mode("well_formed"), [(None,)] * 3)
        with pytest.raises(PySparkException, match="not a valid decimal"):
            cast_with_mode("strict").collect()


def test_casts_on_same_column_are_applied_in_order(spark):
    casts = [
        {"column": "a", "to_type": "string"},
        {"column": "a", "to_type": "date", "format": "yyyyMMdd"},
    ]
    assert_rows_equal(
        apply_casts(frame(spark, "a int", 20240229), casts), [(date(2024, 2, 29),)]
    )


def test_single_outlier_widens_inferred_type(spark):
    samples_by_type = {
        "bigint": ["1", " -2 ", None],
        "decimal(18,3)": ["1", "0.125", "10.5"],
        "decimal(38,0)": ["1", "9" * 19, None],
        "double": ["1", "2e3", None],
        "date": ["2024-02-29", None, None],
        "timestamp_ntz": ["2024-02-29", "2024-03-10 02:30:00.5", None],
        "boolean": ["TRUE", "false", None],
    }
    string_samples = [["1", "2", "007"], ["2024-02-29", "2023-02-29", None], [None] * 3]
    values = [*samples_by_type.values(), *string_samples]
    df = frame(
        spark, ", ".join(f"c{i} string" for i in range(len(values))), *zip(*values)
    )
    assert list(infer_types(df, df.columns).values()) == [
        *samples_by_type,
        *["string"] * 3,
    ]


def test_row_hash_skips_nulls_unless_null_token_is_set(spark):
    df = frame(spark, "a string, b int", (None, 1), ("1", None), ("", 1))
    hashed_df = lineage.add_row_hash(
        lineage.add_row_hash(df), ["a", "b"], "exact", null_token="~"
    )
    expected = [("1", "~||1"), ("1", "1||~"), ("||1", "||1")]
    assert_rows_equal(
        hashed_df.drop("a", "b"), [tuple(map(sha256, texts)) for texts in expected]
    )


def test_lineage_records_input_file_name(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/file_config.parquet")
    lineage_df = lineage.add_lineage(df, Run("r1")).select(
        "file_name", "run_id", "job_id"
    )
    assert lineage_df.first() == ("file_config.parquet", "r1", None)
    assert dict(lineage_df.dtypes)["job_id"] == "string"
