"""Operational reports built from the run history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.audit.history import FAILED, STAGE_NAMES, SUCCESS
from lakesmelt.functions import paths
from lakesmelt.functions.times import epoch_micros, seconds_between
from lakesmelt.operators.columns import union_by_name
from lakesmelt.operators.running import RunningColumn, add_running_columns
from lakesmelt.operators.skew import lookup
from lakesmelt.scratch import materialized


def has_status(status: str) -> Column:
    return F.col("load_status") == status


def duration_seconds() -> Column:
    """Return the load duration in seconds, or null if the logged end precedes the start."""
    start, end = F.col("start_dtm"), F.col("end_dtm")
    return F.when(end >= start, seconds_between(start, end))


def get_successful_table_loads(history_df: DataFrame) -> DataFrame:
    """Return the history rows for successful silver and gold loads."""
    stages = STAGE_NAMES["silver"], STAGE_NAMES["gold"]
    return history_df.filter(
        has_status(SUCCESS) & F.col("load_stage_name").isin(*stages)
    )


def latest_start_time(condition: Column) -> Column:
    """Return an aggregate for the latest start time among history rows matching `condition`."""
    return F.max(F.when(condition, F.col("start_dtm")))


def summarize_daily_health(history_df: DataFrame) -> DataFrame:
    """Summarize loads, runs, failures, manual loads, rows and max duration by day and stage."""
    rows_loaded = F.when(has_status(SUCCESS), F.col("records_succeeded")).otherwise(0)
    return (
        history_df.distinct()
        .groupBy(F.to_date("start_dtm").alias("load_date"), "load_stage_name")
        .agg(
            F.count("*").alias("loads"),
            F.count_distinct("run_id").alias("runs"),
            F.count_if(has_status(FAILED)).alias("failed_loads"),
            F.count_if(F.col("load_type_name") == "Manual").alias("manual_loads"),
            F.sum(rows_loaded).alias("rows_loaded"),
            F.max(duration_seconds()).alias("longest_seconds"),
        )
    )


def summarize_chain_progress(history_df: DataFrame) -> DataFrame:
    """Summarize the time range, rows loaded per layer and blocked layer for each correlation id.

    `stuck_at` is the first layer where a source/target pair failed with no later success, or null
    if there is none. Reruns are not double-counted: only the latest successful load counts for each
    file and for each silver or gold table, whose history rows hold the full table's row count.
    """
    succeeded = has_status(SUCCESS)
    failed = has_status(FAILED)
    stage = F.col("load_stage_name")
    group_keys = ["correlation_id", "load_stage_name", "target_name"]
    loads_df = (
        history_df.filter("correlation_id IS NOT NULL")
        .groupBy(*group_keys, "source_name")
        .agg(
            F.min("start_dtm").alias("started"),
            F.max("end_dtm").alias("ended"),
            F.max(F.when(succeeded, F.struct("start_dtm", "records_succeeded"))).alias(
                "last"
            ),
            (latest_start_time(failed) == latest_start_time(succeeded | failed)).alias(
                "is_stuck"
            ),
        )
    )
    time_range = F.min("started").alias("started"), F.max("ended").alias("ended")
    latest_loads = loads_df.groupBy(
        *group_keys, F.when(stage == STAGE_NAMES["bronze"], F.col("source_name"))
    )
    latest_loads = latest_loads.agg(
        *time_range, F.max("last").alias("last"), F.max("is_stuck").alias("is_stuck")
    )
    row_counts, stuck_layers = [], []
    for layer, stage_name in STAGE_NAMES.items():
        rows_loaded = F.when(stage == stage_name, F.col("last.records_succeeded"))
        row_counts.append(F.sum(rows_loaded).alias(f"{layer}_rows"))
        stuck_layers.append(
            F.when(F.bool_or((stage == stage_name) & F.col("is_stuck")), layer)
        )
    chains = latest_loads.groupBy("correlation_id")
    return chains.agg(
        *time_range, *row_counts, F.coalesce(*stuck_layers).alias("stuck_at")
    )


def reconcile_logged_counts(
    history_df: DataFrame, target_df: DataFrame, table_name: str
) -> DataFrame:
    """Compare a bronze table's logged and stored row counts, with a `finding` per run and file.

    Aggregating the union of both sides matches null keys and avoids an outer join.
    """
    logged_df = history_df.filter(
        (F.col("target_name") == table_name) & has_status(SUCCESS)
    ).select(
        "run_id", paths.file_name("source_name").alias("file_name"), "records_succeeded"
    )
    stored_df = target_df.select("run_id", "file_name", F.lit(True).alias("is_stored"))
    logged_rows = F.max("records_succeeded")
    stored_rows = F.count("is_stored")
    finding = (
        F.when(logged_rows.isNull(), "not_logged")
        .when(logged_rows == stored_rows, "ok")
        .when(stored_rows == 0, "not_stored")
        .otherwise("differs")
    )
    file_groups = union_by_name(logged_df, stored_df).groupBy("run_id", "file_name")
    return file_groups.agg(
        logged_rows.alias("logged_rows"),
        stored_rows.alias("stored_rows"),
        finding.alias("finding"),
    )


def unrecovered_failures(history_df: DataFrame) -> DataFrame:
    """Return the source/target pairs that have failures with no later successful load."""
    load_keys = ["source_name", "target_name"]
    success_groups = history_df.filter(has_status(SUCCESS)).groupBy(*load_keys)
    last_success_df = success_groups.agg(F.max("start_dtm").alias("last_success"))
    return (
        lookup(
            history_df.filter(has_status(FAILED)),
            last_success_df,
            load_keys,
            nulls_match=True,
        )
        .filter("last_success IS NULL OR last_success <= start_dtm")
        .distinct()
        .groupBy(*load_keys)
        .agg(
            F.count("*").alias("open_failures"),
            F.min("start_dtm").alias("failing_since"),
            F.max("last_success").alias("last_success"),
        )
    )


def find_overlapping_writes(history_df: DataFrame) -> DataFrame:
    """Find runs that wrote to the same table concurrently, and count the runs each one overlaps.

    Running counts over start and end events avoid a self-join. A write's overlap count is the
    number of other writes that started before it ended, minus those that had ended by its start.
    """
    writes_df, write_count = materialized(
        history_df.dropna(subset=["target_name", "run_id"])
        .groupBy("target_name", "run_id")
        .agg(
            F.min("start_dtm").alias("write_start"), F.max("end_dtm").alias("write_end")
        )
        .filter("write_end > write_start")
    )
    is_start = F.col("is_start")
    event_time = F.when(is_start, F.col("write_start")).otherwise(F.col("write_end"))
    events_df = writes_df.withColumn("is_start", F.explode(F.lit([True, False])))
    # Sort end events first on ties, so back-to-back writes do not count as overlapping.
    events_df = events_df.withColumn(
        "moment", 2 * epoch_micros(event_time) + is_start.cast("int")
    )
    running_counts = [
        RunningColumn("started", "sum", "INT(is_start)"),
        RunningColumn("ended", "sum", "INT(NOT is_start)"),
    ]
    overlap_count = (
        F.sum(F.when(is_start, -F.col("ended")).otherwise(F.col("started"))) - 1
    )
    return (
        add_running_columns(
            events_df,
            "target_name",
            "moment",
            running_counts,
            max_key_rows=2 * write_count,
        )
        .groupBy(*writes_df.columns)
        .agg(overlap_count.alias("overlapping_runs"))
        .filter("overlapping_runs > 0")
    )
