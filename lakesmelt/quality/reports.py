"""Data quality exceptions and summary tables, shared by all validated tables."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.basics import typed_lit, struct_of, string_lit
from lakesmelt.quality.rules import FAILURE_COLUMNS, FAILURES_TYPE, flagged_rows
from lakesmelt.run import Run, utc_now
from lakesmelt.session import create_empty_df
from lakesmelt.settings import Settings
from lakesmelt.tables import Lake, Write


def count_failures(annotated_df: DataFrame) -> DataFrame:
    """Count failed rows per `correlation_id` and rule, for errors and warnings in one pass."""
    return (
        flagged_rows(annotated_df)
        .select("correlation_id", *FAILURE_COLUMNS.values())
        .toDF("correlation_id", *FAILURE_COLUMNS)
        .unpivot(
            "correlation_id", list(FAILURE_COLUMNS), "quality_check_type", "failures"
        )
        .select("correlation_id", "quality_check_type", F.inline("failures"))
        .groupBy("correlation_id", "quality_check_type", "name", "message")
        .count()
    )


def read_exceptions(lake: Lake, table_name: str, columns_ddl: str) -> DataFrame:
    """Read a table's flagged rows from the exceptions table.

    The result has the columns in `columns_ddl`, followed by `dq_errors` and `dq_warnings`.
    """
    schema = ", ".join(
        [columns_ddl, *(f"{name} {FAILURES_TYPE}" for name in FAILURE_COLUMNS.values())]
    )
    if not lake.exists(lake.system.quality_exceptions):
        return create_empty_df(lake.spark, schema)
    return (
        lake.read(lake.system.quality_exceptions)
        .filter(F.col("source_table_path") == table_name)
        .select(F.col("exception_record").cast(f"struct<{schema}>").alias("record"))
        .select("record.*")
    )


@dataclass(frozen=True)
class QualityReport:
    """Writes one run's quality results for `table_name`. Nothing is written for passing rows."""

    lake: Lake
    run: Run
    table_name: str
    rules: Sequence[Settings]

    def store(self, annotated_df: DataFrame, write_id: str | None = None) -> None:
        """Write the exceptions, then derive the summary from them to avoid rerunning the checks."""
        exceptions_write = self.store_exceptions(annotated_df, write_id)
        if exceptions_write is not None:
            failure_cols = (
                F.variant_get("exception_record", f"$.{column}", FAILURES_TYPE).alias(
                    column
                )
                for column in FAILURE_COLUMNS.values()
            )
            correlation_id = F.col("record_correlation_id").alias("correlation_id")
            self.store_summary(
                exceptions_write.read_back().select(correlation_id, *failure_cols),
                write_id,
            )

    def store_exceptions(
        self, annotated_df: DataFrame, write_id: str | None = None
    ) -> Write | None:
        """Append each flagged row and its failures as a single variant, to support any schema."""
        record = struct_of(
            name for name in annotated_df.columns if name != "correlation_id"
        )
        exceptions_df = flagged_rows(annotated_df).select(
            string_lit(self.run.correlation_id).alias("correlation_id"),
            *self._run_columns(),
            F.to_variant_object(record).alias("exception_record"),
            self._load_of(annotated_df).alias("record_correlation_id"),
        )
        table = self.lake.table(self.lake.system.quality_exceptions)
        return table.append(exceptions_df, write_id, skip_empty=True)

    def store_summary(
        self, annotated_df: DataFrame, write_id: str | None = None
    ) -> Write | None:
        """Append failure counts per load and rule, along with the configured rule definitions."""
        counts_df = count_failures(
            annotated_df.withColumn("correlation_id", self._load_of(annotated_df))
        )
        definitions = F.parse_json(F.lit(json.dumps(list(self.rules), default=str)))
        summary_df = counts_df.select(
            "*", *self._run_columns(), definitions.alias("rule_definitions")
        )
        table = self.lake.table(self.lake.system.quality_summary)
        return table.append(summary_df, write_id, skip_empty=True)

    def _load_of(self, df: DataFrame) -> Column:
        """Return each row's `correlation_id`, or this run's if the column is missing."""
        if "correlation_id" in df.columns:
            return F.col("correlation_id").cast("string")
        return string_lit(self.run.correlation_id)

    def _run_columns(self) -> list[Column]:
        return [
            F.lit(self.table_name).alias("source_table_path"),
            string_lit(self.run.job_id).alias("job_id"),
            string_lit(self.run.run_id).alias("run_id"),
            typed_lit(utc_now()).alias("processed_time"),
        ]
