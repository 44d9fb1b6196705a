"""An isolated per-job lake, plus the constants and config helpers shared by all jobs."""

from __future__ import annotations

from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesmelt.functions import paths
from lakesmelt.jobs.source_tables import SOURCE_COLUMNS
from lakesmelt.run import Run
from lakesmelt.scratch import scratch_folder
from lakesmelt.session import apply_defaults, create_empty_df
from lakesmelt.settings import Settings
from lakesmelt.sources.archive import unpack_files
from lakesmelt.tables import Lake

TODAY = date(2025, 1, 3)

# Split point for jobs that load in two batches or use historical data as a baseline.
CUTOFF = "TIMESTAMP_NTZ '2024-12-20 00:00:00'"
LOADED_EARLY = f"load_create_dtm < {CUTOFF}"
LOADED_LATE = f"load_create_dtm >= {CUTOFF}"

_KEY_BUCKETS = 8

PAYMENT_FIELDS = ("txn_id", "card_number", "txn_time", "amount", "currency", "memo")


def string_schema(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


PAYMENT_SCHEMA = string_schema(*PAYMENT_FIELDS)


def job_run(run_id: str = "r1", user_id: str = "TR_loader") -> Run:
    return Run(
        run_id, correlation_id="c1", user_id=user_id, entry_point="jobs", today=TODAY
    )


def file_source(
    folder: str, file_format: str, extension: str, **properties: Any
) -> Settings:
    base_properties = {
        "source_path": folder,
        "format": file_format,
        "extension": extension,
    }
    return {"type": "file", "properties": {**base_properties, **properties}}


def table_source(table: str, **properties: Any) -> Settings:
    return {"type": "table", "properties": {"table": table, **properties}}


def named_expressions(**expressions: str) -> list[Settings]:
    """Build required `{name, expr}` config entries for columns or metrics."""
    return [
        {"name": name, "expr": expr, "required": True}
        for name, expr in expressions.items()
    ]


def key_bucket(key: str) -> str:
    """Return SQL for a hash-bucket partition column, so merges rewrite only affected buckets."""
    return f"pmod(hash({key}), {_KEY_BUCKETS})"


def well_formed_casts(**types: str) -> list[Settings]:
    return [
        {"column": name, "to_type": dtype, "mode": "well_formed"}
        for name, dtype in types.items()
    ]


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table without creating a lake."""
    return Workspace(spark, data_dir).source(table)


class Workspace:
    """Provides the source tables in `data_dir` and an empty lake in the shared scratch folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_defaults(spark)
        self.data_dir = data_dir

    @cached_property
    def lake(self) -> Lake:
        root = scratch_folder(self.spark, "lake")
        return Lake(self.spark, root, prefix=f"job_{root.key[-12:]}_")

    def source(self, table: str) -> DataFrame:
        reader = self.spark.read.schema(SOURCE_COLUMNS[table])
        return reader.parquet(f"{self.data_dir}/{table}.parquet")

    def attach(self, table: str, name: str) -> str:
        """Register a source table in the lake as `name` and return that name."""
        self.lake.attach(
            name, f"{self.data_dir}/{table}.parquet", SOURCE_COLUMNS[table]
        )
        return name

    def land(self, folder: str = "") -> None:
        """Unpack the text files under `folder` (all by default) into the landing folder."""
        prefix = f"{folder}/" if folder else ""
        files_df = self.source("landing_files").filter(
            F.col("file_path").startswith(prefix)
        )
        (self.lake.landing / folder).make_folder()
        unpack_files(files_df, "file_text", self.lake.landing)

    def land_feeds(self, feeds_df: DataFrame) -> None:
        """Unpack only the text files under each feed's `source_path` into the landing folder."""
        folders_df = feeds_df.select(paths.parent_folder("source_path")).distinct()
        feed_folders = F.lit([folder for (folder,) in folders_df.collect()]).cast(
            "array<string>"
        )
        in_feed = F.arrays_overlap(paths.ancestor_folders("file_path"), feed_folders)
        unpack_files(
            self.source("landing_files").filter(in_feed), "file_text", self.lake.landing
        )

    def land_mainframe_files(self) -> None:
        unpack_files(self.source("mainframe_files"), "file_bytes", self.lake.landing)

    def result(self, table: str, schema_ddl: str) -> DataFrame:
        """Read the columns in `schema_ddl` from a table.

        Return an empty DataFrame if the table or columns were never created due to empty input.
        """
        schema = StructType.fromDDL(schema_ddl)
        if self.lake.table(table).exists():
            table_df = self.lake.table(table).read()
            if set(schema.names) <= set(table_df.columns) or not table_df.isEmpty():
                return table_df.select(schema.names)
        return create_empty_df(self.spark, schema)
