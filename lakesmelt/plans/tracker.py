"""The load tracker table, which records one row per attempt to load a file into a table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.basics import all_of
from lakesmelt.sources.listing import look_back_start

LOADED = "SUCCESS"
FAILED = "FAILED"
QUARANTINED = "QUARANTINED"

TRACKER_SCHEMA = """tracker_id string, lob string, category string, subcategory string,
    file_name string, source_path string, dest_table string, load_status string,
    load_timestamp timestamp_ntz, batch_id string, row_count bigint"""

DEFAULT_LOOK_BACK_DAYS = 7


def modified_between(start_date: date | None, end_date: date | None) -> Column:
    """Build an inclusive date range filter on `modified_ts`. Either bound may be None."""
    modified_date = F.to_date("modified_ts")
    conditions = []
    if start_date:
        conditions.append(modified_date >= start_date.isoformat())
    if end_date:
        conditions.append(modified_date <= end_date.isoformat())
    return all_of(conditions)


def in_default_window(today: date) -> Column:
    """Build a filter for the default lookback window, used when a run specifies no dates."""
    return modified_between(look_back_start(today, DEFAULT_LOOK_BACK_DAYS), today)


def _is_success() -> Column:
    return F.col("load_status") == LOADED


def _attempt_order() -> Column:
    return F.struct("load_timestamp", "tracker_id")


def filter_pending_loads(candidates_df: DataFrame, tracker_df: DataFrame) -> DataFrame:
    """Return rows whose (`source_path`, `dest_table`) has no successful load in the tracker."""
    return candidates_df.join(
        tracker_df.filter(_is_success()), ["source_path", "dest_table"], "anti"
    )


def get_backlog(files_df: DataFrame, tracker_df: DataFrame, today: date) -> DataFrame:
    """Return files never loaded into any table, with their attempt count and latest status."""
    attempts_df = tracker_df.groupBy(F.col("source_path").alias("file_path")).agg(
        F.count("*").alias("attempts"),
        F.bool_or(_is_success()).alias("was_loaded"),
        F.max_by("load_status", _attempt_order()).alias("last_status"),
    )
    is_recent = in_default_window(today).alias("in_default_window")
    return (
        files_df.join(attempts_df, "file_path", "left")
        .filter("was_loaded IS NOT TRUE")
        .select("file_path", "attempts", "last_status", is_recent)
        .fillna({"attempts": 0})
    )


def find_duplicate_loads(tracker_df: DataFrame) -> DataFrame:
    """Return files loaded into a table more than once, with the row count added by reloads."""
    keys = ["source_path", "dest_table"]
    row_count = F.zeroifnull("row_count")
    return (
        tracker_df.filter(_is_success())
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("loads"),
            F.min("load_timestamp").alias("first_loaded"),
            F.max("load_timestamp").alias("last_loaded"),
            (F.sum(row_count) - F.min_by(row_count, _attempt_order())).alias(
                "surplus_rows"
            ),
        )
        .filter("loads > 1")
    )
