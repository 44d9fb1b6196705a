"""Tests for data quality rules and reports."""

from datetime import datetime

import pytest

from lakesmelt import ConfigError, Run
from lakesmelt.quality.checks import CHECK_FUNCTIONS
from lakesmelt.quality.reports import QualityReport, read_exceptions
from lakesmelt.quality.rules import check_rows, flagged_rows, get_valid_rows, rule
from tests.support import assert_rows_equal, frame

ROWS = [
    (1, None, None, None),
    (2, "", 1, datetime(2024, 1, 1)),
    (3, " ", 5, datetime(2999, 1, 1)),
    (4, "2024-02-29", 5, None),
    (5, "2024-02-29 10:00:00", 9, None),
]

# Maps each check to its arguments and the IDs of the rows expected to fail.
FAILURE_CASES = {
    "is_not_null": ({"column": "text"}, [1]),
    "is_not_empty": ({"column": "text"}, [2]),
    "is_not_null_and_not_empty": ({"column": "text", "trim_strings": True}, [1, 2, 3]),
    "is_in_list": ({"column": "n", "allowed": [1, 5, None]}, [5]),
    "is_not_null_and_is_in_list": ({"column": "n", "allowed": [1, 5]}, [1, 5]),
    "is_not_less_than": ({"column": "at", "limit": datetime(2024, 1, 2)}, [2]),
    "is_not_greater_than": ({"column": "n + 1", "limit": 6}, [5]),
    "is_in_range": ({"column": "n", "min_limit": 5, "max_limit": 5.5}, [2, 5]),
    "is_not_in_range": ({"column": "n", "min_limit": 1, "max_limit": 5}, [2, 3, 4]),
    "regex_match": ({"column": "text", "regex": ":", "negate": True}, [5]),
    "is_valid_date": ({"column": "text", "date_format": "yyyy-MM-dd"}, [2, 3, 5]),
    "is_valid_timestamp": ({"column": "text"}, [2, 3, 4]),
    "is_not_in_future": ({"column": "at", "offset": 60}, [3]),
    "sql_expression": ({"expression": "n > id"}, [2]),
    "is_unique": ({"columns": "n"}, [3, 4]),
    "foreign_key": ({"columns": "n", "ref_table": "other", "ref_columns": "n"}, [2]),
    "is_in_stored_range": (
        {"column": "id", "limits_table": "other", "group_by": "n"},
        [1, 4],
    ),
}


@pytest.fixture
def rows(spark):
    return frame(spark, "id int, text string, n int, at timestamp_ntz", *ROWS)


@pytest.mark.parametrize("function", CHECK_FUNCTIONS)
def test_each_check_flags_expected_rows(spark, rows, function):
    arguments, failing_ids = FAILURE_CASES[function]
    limits = [(5, 0, 3), (9, None, None), (None, 2, None)]
    reference_df = frame(
        spark, "n int, lower_limit int, upper_limit int", *limits, *limits
    )
    checked_df = check_rows(
        rows, [rule("r", function, **arguments)], {"other": reference_df}.get
    )
    assert_rows_equal(flagged_rows(checked_df).select("id"), zip(failing_ids))


def test_warning_flags_row_without_rejecting_it(rows):
    rules = [
        rule("has_n", "is_not_null", column="n"),
        rule("has_time", "is_not_null", "warn", column="at") | {"filter": "id < 5"},
    ]
    checked_df = check_rows(rows, rules)
    assert_rows_equal(get_valid_rows(checked_df), ROWS[1:])
    violations_df = flagged_rows(checked_df).select(
        "id", "dq_errors.name", "dq_warnings.name"
    )
    assert_rows_equal(
        violations_df, [(1, ["has_n"], ["has_time"]), (4, None, ["has_time"])]
    )


def test_check_rows_without_rules_returns_input_unchanged(rows):
    assert check_rows(rows, []) is rows


def test_all_invalid_rules_are_reported_in_one_error(rows):
    rules = [
        {"name": "no check"},
        rule("a", "is_shiny", column="n"),
        rule("b", "is_not_null", "fatal", column="n"),
        rule("c", "is_not_null", column="absent"),
        rule("d", "is_in_range", column="n"),
        rule("e", "regex_match", column="text", regex="("),
        rule("f", "sql_expression", expression="n +* 1"),
    ]
    with pytest.raises(ConfigError) as exc_info:
        check_rows(rows, rules + [rule("twice", "is_not_null", column="n")] * 2)
    assert all(
        f"rule {index + 1}:" in str(exc_info.value) for index in range(len(rules))
    )
    assert "twice names several rules" in str(exc_info.value)


def test_report_tables_support_any_source_schema_and_skip_clean_data(spark, lake, rows):
    def write_report(table_name, df, column):
        rules = [rule("filled", "is_not_null", column=column)]
        QualityReport(lake, Run("r1", "c1"), table_name, rules).store(
            check_rows(df, rules)
        )

    write_report("first", rows, "id")
    assert not lake.exists(lake.system.quality_exceptions)
    assert not lake.exists(lake.system.quality_summary)

    write_report("first", rows, "at")
    write_report(
        "second", frame(spark, "k int, tags array<string>", (None, ["a", None])), "k"
    )
    exceptions_df = read_exceptions(lake, "second", "tags array<string>")
    assert_rows_equal(exceptions_df, [(["a", None], [("filled", "k is null")], None)])
    summary_df = lake.read(lake.system.quality_summary)
    counts_df = summary_df.select("source_table_path", "correlation_id", "count")
    assert_rows_equal(counts_df, [("first", "c1", 3), ("second", "c1", 1)])
