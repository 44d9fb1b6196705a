"""Operational reports on the run history: row counts, health, overlaps, lineage and durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesmelt.audit import reports, table_lineage
from lakesmelt.audit.durations import DurationModel, get_load_durations
from lakesmelt.jobs import duck
from lakesmelt.jobs.workspace import (
    CUTOFF,
    LOADED_EARLY,
    LOADED_LATE,
    Workspace,
    named_expressions,
    job_run,
    read_source,
    table_source,
)
from lakesmelt.plans.layers import run_gold, run_silver


def run_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two silver appends and two gold loads, the last with no input, and return the history.

    Each run is reconciled against its table's total row count, so the second append is logged
    as failed.
    """
    workspace = Workspace(spark, data_dir)
    source = table_source(workspace.attach("card_txns", "lake.bronze.card_txns"))
    for run_id, predicate in (("r1", LOADED_EARLY), ("r2", LOADED_LATE)):
        config = {
            "source": source,
            "transform": {"filters": predicate},
            "destination": {"table": "lake.silver.card_txns", "mode": "append"},
        }
        run_silver(workspace.lake, config, job_run(run_id))
    merchant_agg = {
        "group_by": "merchant_id",
        "metrics": named_expressions(txn_count="count(1)"),
    }
    for run_id, table in (
        ("r3", "lake.silver.card_txns"),
        ("r4", "lake.silver.corrections"),
    ):
        config = {
            "source": table_source(table, optional=True),
            "transform": {"aggregations": merchant_agg},
            "destination": {"table": "lake.gold.merchants", "mode": "overwrite"},
        }
        run_gold(workspace.lake, config, job_run(run_id))
    count_columns = ("records_total", "records_succeeded")
    history_df = workspace.lake.read(workspace.lake.system.run_history)
    return history_df.select(
        "run_id", "load_stage_name", "operation_type", *count_columns, "load_status"
    )


RUN_RECONCILE_SQL = f"""
    SELECT run_id, load_stage_name, operation_type, held AS records_total,
        held AS records_succeeded, if(held = written, 'Success', 'Failed') AS load_status
    FROM (
        SELECT count(*) AS total, count(*) FILTER ({duck.LOADED_EARLY}) AS early,
            count(DISTINCT [merchant_id]) AS merchants
        FROM card_txns),
    LATERAL (VALUES
        ('r1', 'BronzeToSilver', 'append', early, early),
        ('r2', 'BronzeToSilver', 'append', total, total - early),
        ('r3', 'SilverToGold', 'overwrite', merchants, merchants),
        ('r4', 'SilverToGold', 'overwrite', 0, 0)
    ) runs(run_id, load_stage_name, operation_type, held, written)"""


def history_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile debit row counts with the run history.

    Flags count mismatches, unlogged loads, and logged loads with no stored rows.
    """
    history_df = read_source(spark, data_dir, "run_history")
    debits_df = read_source(spark, data_dir, "bronze_debits")
    return reports.reconcile_logged_counts(history_df, debits_df, "lake.bronze.debits")


HISTORY_RECOUNT_SQL = """
    WITH noted AS (
        SELECT [run_id, regexp_extract(source_name, '[^/]*$')] AS pair,
            max(records_succeeded) AS logged_rows
        FROM run_history WHERE target_name = 'lake.bronze.debits' AND load_status = 'Success'
        GROUP BY ALL),
    counted AS (SELECT [run_id, file_name] AS pair, count(*) AS n FROM bronze_debits GROUP BY ALL)
    SELECT pair[1] AS run_id, pair[2] AS file_name, logged_rows, coalesce(n, 0) AS stored_rows,
        CASE WHEN logged_rows IS NULL THEN 'not_logged' WHEN logged_rows = stored_rows THEN 'ok'
            WHEN n IS NULL THEN 'not_stored' ELSE 'differs' END AS finding
    FROM noted FULL JOIN counted USING (pair)"""


def daily_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loads, failures, manual reruns, rows loaded and max duration by day and stage."""
    return reports.summarize_daily_health(read_source(spark, data_dir, "run_history"))


DAILY_LOAD_HEALTH_SQL = """
    SELECT start_dtm::DATE AS load_date, load_stage_name, count(*) AS loads,
        count(DISTINCT run_id) AS runs, count(*) FILTER (load_status = 'Failed') AS failed_loads,
        count(*) FILTER (load_type_name = 'Manual') AS manual_loads,
        coalesce(sum(records_succeeded) FILTER (load_status = 'Success'), 0)::BIGINT AS rows_loaded,
        max(epoch_us(end_dtm) - epoch_us(start_dtm)) FILTER (end_dtm >= start_dtm) / 1e6
            AS longest_seconds
    FROM (SELECT DISTINCT * FROM run_history) GROUP BY ALL"""


def chain_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run chain's row count per layer and its first layer with an open failure."""
    return reports.summarize_chain_progress(read_source(spark, data_dir, "run_history"))


CHAIN_PROGRESS_SQL = """
    WITH loads AS (
        SELECT *,
            list_position(['RawToBronze', 'BronzeToSilver', 'SilverToGold'], load_stage_name) AS n,
            load_status = 'Success' AND row_number() OVER (
                PARTITION BY correlation_id, load_stage_name, load_status, target_name,
                    if(load_stage_name = 'RawToBronze', source_name, NULL)
                ORDER BY start_dtm DESC, records_succeeded DESC) = 1 AS counts,
            load_status = 'Failed' AND NOT EXISTS (
                FROM run_history later
                WHERE later.load_status = 'Success' AND later.start_dtm > h.start_dtm
                    AND later.correlation_id = h.correlation_id
                    AND later.load_stage_name = h.load_stage_name
                    AND later.source_name IS NOT DISTINCT FROM h.source_name
                    AND later.target_name IS NOT DISTINCT FROM h.target_name) AS is_open
        FROM run_history h WHERE correlation_id IS NOT NULL)
    SELECT correlation_id, min(start_dtm) AS started, max(end_dtm) AS ended,
        sum(records_succeeded) FILTER (counts AND n = 1)::BIGINT AS bronze_rows,
        sum(records_succeeded) FILTER (counts AND n = 2)::BIGINT AS silver_rows,
        sum(records_succeeded) FILTER (counts AND n = 3)::BIGINT AS gold_rows,
        ['bronze', 'silver', 'gold'][min(n) FILTER (is_open)] AS stuck_at
    FROM loads GROUP BY correlation_id"""


def unrecovered_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loads that need a rerun because they failed and have not succeeded since."""
    return reports.unrecovered_failures(read_source(spark, data_dir, "run_history"))


UNRECOVERED_FAILURES_SQL = """
    SELECT source_name, target_name, count(*) AS open_failures, min(start_dtm) AS failing_since,
        last_success
    FROM (
        SELECT *, max(start_dtm) FILTER (load_status = 'Success')
            OVER (PARTITION BY source_name, target_name) AS last_success
        FROM (SELECT DISTINCT * FROM run_history))
    WHERE load_status = 'Failed' AND (last_success > start_dtm) IS NOT TRUE GROUP BY ALL"""


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent writes to the same table, which cause conflicts and duplicate loads."""
    return reports.find_overlapping_writes(read_source(spark, data_dir, "run_history"))


OVERLAPPING_RUNS_SQL = """
    WITH writes AS (
        SELECT target_name, run_id, min(start_dtm) AS write_start, max(end_dtm) AS write_end
        FROM run_history GROUP BY ALL HAVING write_end > write_start)
    SELECT a.*, count(*) AS overlapping_runs
    FROM writes a JOIN writes b ON a.target_name = b.target_name AND a.run_id <> b.run_id
        AND a.write_start < b.write_end AND b.write_start < a.write_end
    GROUP BY ALL"""


def downstream_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct and transitive downstream tables of each table."""
    return table_lineage.find_downstream_tables(
        read_source(spark, data_dir, "run_history")
    )


def failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that may be stale because their latest load, or an upstream load, failed."""
    return table_lineage.find_stale_tables(read_source(spark, data_dir, "run_history"))


def load_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of recent loads using a model trained on earlier loads."""
    loads_df = get_load_durations(read_source(spark, data_dir, "run_history"))
    model = DurationModel.fit(loads_df.filter(f"start_dtm < {CUTOFF}"))
    return model.predict(loads_df.filter(f"start_dtm >= {CUTOFF}")).select(
        "run_id",
        "target_name",
        "operation_type",
        "records_total",
        "seconds",
        "predicted_seconds",
    )
