"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakesmelt.errors import ConfigError
from lakesmelt.session import is_local_mode
from lakesmelt.storage import Location

# Session config for the broadcast threshold, in bytes of Parquet. The row count is also capped,
# because Parquet can compress a very large number of rows into a small file.
MAX_BROADCAST_SETTING = "spark.lakesmelt.broadcast.maxBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 10 * 1024**2
_MAX_BROADCAST_ROWS = 500_000

# Folders created by `materialized` within the innermost `scratch_scope`.
_scoped_locations: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


class Counted(NamedTuple):
    """A DataFrame that is cheap to re-read, with its row count."""

    rows: DataFrame
    row_count: int


def _checkpoint_root(spark: SparkSession) -> str:
    """This application's part of the shared folder named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if shared_dir is None and not is_local_mode(spark):
            raise ConfigError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="lakesmelt-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique location for a scratch folder."""
    return Location.of(spark, _checkpoint_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def _observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return rows.observe(observation, F.count("*").alias("rows")), observation


def checkpoint_and_count(rows: DataFrame) -> Counted:
    """Materialize a DataFrame with few columns as a reliable checkpoint and count its rows."""
    _checkpoint_root(rows.sparkSession)
    rows, observation = _observe_row_count(rows)
    return Counted(rows.checkpoint(), observation.get["rows"])


def write_parquet(
    rows: DataFrame, folder: Location, partition_by: str | None = None
) -> int:
    """Write Parquet to a new folder and return the row count, computed in the same pass."""
    rows, observation = _observe_row_count(rows)
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(folder.uri, partitionBy=partition_by)
    return observation.get["rows"]


def materialized(rows: DataFrame, lasting: bool = False) -> Counted:
    """Materialize a DataFrame as Parquet in a scratch folder.

    Unlike a checkpoint, this allows column pruning and gives Spark accurate sizes for join
    planning. Set `lasting` for results that must outlive the enclosing `scratch_scope`.
    """
    folder = scratch_folder(rows.sparkSession, "rows")
    row_count = write_parquet(rows, folder)
    if not lasting and (temp_folders := _scoped_locations.get()) is not None:
        temp_folders.append(folder)
    return Counted(
        rows.sparkSession.read.schema(rows.schema).parquet(folder.literal_uri),
        row_count,
    )


def fits_broadcast(counted: Counted) -> bool:
    """Return whether a `materialized` DataFrame is small enough to broadcast."""
    if counted.row_count > _MAX_BROADCAST_ROWS:
        return False
    spark = counted.rows.sparkSession
    size_bytes = sum(
        Location.of(spark, unquote(uri)).size() for uri in counted.rows.inputFiles()
    )
    return size_bytes <= int(
        spark.conf.get(MAX_BROADCAST_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES))
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the temporary files that `materialized` writes in this block, if the block succeeds.

    Files are kept on failure because the exception may reference DataFrames that read them.
    """
    temp_folders: list[Location] = []
    token = _scoped_locations.set(temp_folders)
    try:
        yield
    finally:
        _scoped_locations.reset(token)
    for folder in temp_folders:
        folder.fs.delete_dir(folder.path)
