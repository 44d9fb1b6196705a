"""Reconcile row counts and write the run history and error log."""

from __future__ import annotations

import logging
import traceback
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesmelt.functions.basics import typed_lit, quoted, string_lit
from lakesmelt.operators.columns import union_by_name
from lakesmelt.operators.tally import RowRemoval
from lakesmelt.run import Run, utc_now
from lakesmelt.session import create_local_df
from lakesmelt.tables import Lake

logger = logging.getLogger(__name__)

SUCCESS, FAILED = "Success", "Failed"

STAGE_NAMES = {
    "bronze": "RawToBronze",
    "silver": "BronzeToSilver",
    "gold": "SilverToGold",
}
UNKNOWN_STAGE = "UnknownStage"

HISTORY_COLUMNS = """job_id string, run_id string, correlation_id string, source_name string,
    target_name string, load_stage_name string, operation_type string, records_total bigint,
    records_succeeded bigint, records_rejected bigint, records_deleted bigint,
    records_duplicate bigint, load_status string, manual_intervention_reason string,
    start_dtm timestamp_ntz, end_dtm timestamp_ntz, load_type_name string,
    load_create_user_id string"""

ERROR_COLUMNS = """job_id string, run_id string, correlation_id string, layer string,
    entry_point string, error_type string, error_message string, stack_trace string,
    created_dtm timestamp_ntz"""


def _count_rows_per_file(
    df: DataFrame, file_column: str, count_column: str
) -> DataFrame:
    return df.groupBy(quoted(file_column)).count().toDF("source_name", count_column)


def _reconciliation_status(counts_match: Column) -> Column:
    return F.when(counts_match, SUCCESS).otherwise(FAILED)


def reconcile_files(
    source_df: DataFrame, target_df: DataFrame, file_column: str
) -> DataFrame:
    """Compare row counts per file between the source and this run's rows in the target."""
    return (
        _count_rows_per_file(source_df, file_column, "records_total")
        .join(
            _count_rows_per_file(target_df, file_column, "records_succeeded"),
            "source_name",
            "left",
        )
        .fillna({"records_succeeded": 0})
        .withColumn(
            "load_status",
            _reconciliation_status(
                F.col("records_total") == F.col("records_succeeded")
            ),
        )
    )


def reconcile_files_with_removals(
    source_df: DataFrame,
    removals: Sequence[RowRemoval],
    staged_df: DataFrame,
    target_df: DataFrame,
) -> DataFrame:
    """Count rows read, removed and written per `file_path`; check all staged rows were written."""
    dfs_by_metric = {
        "records_total": source_df,
        "offered": staged_df,
        "records_succeeded": target_df,
    }
    entries = [(name, df, 1) for name, df in dfs_by_metric.items()]
    for metric, before_df, after_df in removals:
        entries += [(metric, before_df, 1), (metric, after_df, -1)]
    signed_dfs = (
        df.select("file_path", F.lit(sign).alias(name)) for name, df, sign in entries
    )
    deltas_df = union_by_name(*signed_dfs).withColumnRenamed("file_path", "source_name")
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in deltas_df.columns[1:])
    is_complete = F.col("offered") == F.col("records_succeeded")
    return (
        deltas_df.groupBy("source_name")
        .agg(*sums)
        .withColumn("load_status", _reconciliation_status(is_complete))
    )


def summarize_fully_loaded_files(target_df: DataFrame, file_column: str) -> DataFrame:
    """Return the `reconcile_files` counts when every source row is known to have been written."""
    counts_df = _count_rows_per_file(target_df, file_column, "records_succeeded")
    return counts_df.withColumn("records_total", F.col("records_succeeded"))


def reconcile_table(target_df: DataFrame, rows_written: int) -> DataFrame:
    """Return one row with the target's row count and whether it matches `rows_written`."""
    row_count = F.count("*")
    status = _reconciliation_status(row_count == rows_written).alias("load_status")
    return target_df.select(
        row_count.alias("records_total"), row_count.alias("records_succeeded"), status
    )


@dataclass(frozen=True)
class Auditor:
    """Writes audit records for one load. The start time defaults to when the auditor is created."""

    lake: Lake
    run: Run
    layer: str
    source_name: str | None = None
    target_name: str | None = None
    operation_type: str = "write"
    started: datetime = field(default_factory=utc_now)

    def record(
        self, outcomes_df: DataFrame, write_id: str | None = None, **values: object
    ) -> None:
        """Append one history row per outcome in a single write, skipped if there are no outcomes.

        Column values come from `outcomes_df`, falling back to `values` and then the run's defaults.
        """
        schema = StructType.fromDDL(HISTORY_COLUMNS)
        defaults = {
            **{name: 0 for name in schema.names if name.startswith("records_")},
            **self._run_ids,
            "source_name": self.source_name,
            "target_name": self.target_name,
            "load_stage_name": STAGE_NAMES.get(self.layer, UNKNOWN_STAGE),
            "operation_type": self.operation_type,
            "load_status": SUCCESS,
            "manual_intervention_reason": self.run.manual_intervention_reason,
            "start_dtm": self.started,
            "end_dtm": utc_now(),
            "load_type_name": self.run.load_type,
            "load_create_user_id": self.run.user_id,
            **values,
        }
        default_columns = {
            name: typed_lit(value)
            for name, value in defaults.items()
            if value is not None and name not in outcomes_df.columns
        }
        history_table = self.lake.table(self.lake.system.run_history)
        history_table.append(
            outcomes_df.withColumns(default_columns).to(schema),
            write_id,
            skip_empty=True,
        )

    def record_status(self, status: str, write_id: str | None = None) -> None:
        """Append a single history row with zero counts."""
        status_df = create_local_df(
            self.lake.spark, [{"load_status": status}], "load_status string"
        )
        self.record(status_df, write_id)

    def record_error(self, error: BaseException, context: str) -> None:
        """Append the error to the error log. Never raises, to avoid masking the original error."""
        entry = {
            **self._run_ids,
            "layer": self.layer,
            "entry_point": self.run.entry_point,
            "error_type": type(error).__name__,
            "error_message": f"{context}: {error}",
            "stack_trace": "".join(traceback.format_exception(error)),
            "created_dtm": utc_now(),
        }
        try:
            error_df = create_local_df(self.lake.spark, [entry], ERROR_COLUMNS)
            self.lake.table(self.lake.system.error_logs).append(error_df)
        except Exception:
            logger.exception("Could not write to the error log.")

    def record_faults(
        self, messages_df: DataFrame, error_type: str, write_id: str
    ) -> None:
        """Append one error log row per message, for errors that tasks detected without raising."""
        metadata = {
            **self._run_ids,
            "layer": self.layer,
            "entry_point": self.run.entry_point,
        }
        audit_columns = {name: string_lit(value) for name, value in metadata.items()}
        audit_columns |= {
            "error_type": F.lit(error_type),
            "created_dtm": typed_lit(utc_now()),
        }
        errors_df = messages_df.toDF("error_message").withColumns(audit_columns)
        error_table = self.lake.table(self.lake.system.error_logs)
        error_table.append(
            errors_df.to(StructType.fromDDL(ERROR_COLUMNS)), write_id, skip_empty=True
        )

    def record_failure(
        self, error: BaseException, context: str, files_df: DataFrame | None
    ) -> None:
        """Log the error and mark each `file_path` (or the run, if None) as failed. Never raises."""
        logger.error("%s failed: %s", context, type(error).__name__)
        self.record_error(error, context)
        try:
            if files_df is None:
                self.record_status(FAILED)
            else:
                self.record(
                    files_df.select("file_path").toDF("source_name"), load_status=FAILED
                )
        except Exception:
            logger.exception("Could not record the failure in the run history.")

    @property
    def _run_ids(self) -> dict[str, str | None]:
        run = self.run
        return {
            "job_id": run.job_id,
            "run_id": run.run_id,
            "correlation_id": run.correlation_id,
        }
