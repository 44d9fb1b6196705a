"""Tests for audit reports using a synthetic run history."""

from lakesmelt.audit.reports import summarize_chain_progress
from tests.support import assert_rows_equal, frame

SCHEMA = """correlation_id string, load_stage_name string, source_name string, target_name string,
    load_status string, records_succeeded bigint, start_dtm int"""


def test_failure_clears_only_when_same_load_succeeds_and_reruns_count_once(spark):
    history_df = frame(
        spark,
        SCHEMA,
        ("stuck", "BronzeToSilver", "a", "x", "Failed", 0, 1),
        ("stuck", "BronzeToSilver", "b", "y", "Success", 5, 2),
        ("mended", "RawToBronze", "f1", "a", "Success", 3, 1),
        ("mended", "RawToBronze", "f2", "a", "Success", 4, 1),
        ("mended", "BronzeToSilver", "a", "x", "Failed", 0, 2),
        ("mended", "BronzeToSilver", "a", "x", "Success", 6, 3),
        ("mended", "BronzeToSilver", "a", "x", "Success", 7, 4),
    )
    assert_rows_equal(
        summarize_chain_progress(history_df.selectExpr("*", "start_dtm AS end_dtm")),
        [("stuck", 1, 2, None, 5, None, "silver"), ("mended", 1, 4, 7, 7, None, None)],
    )
