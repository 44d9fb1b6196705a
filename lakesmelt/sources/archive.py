"""Restore files archived as table rows."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from lakesmelt.errors import ConfigError
from lakesmelt.functions.basics import quoted_col
from lakesmelt.functions.times import epoch_micros
from lakesmelt.storage import Location


def unpack_files(archive_df: DataFrame, content_col: str, root: Location) -> None:
    """Write each row's `content_col` to its `file_path` under `root`, on the executors.

    Text is written as UTF-8, and modification times are restored from `modified_ts`. Raises
    `ConfigError` if the file system cannot preserve them, since loads select files by
    modification time. Writes are idempotent, so task retries are safe.
    """
    fs = root.fs
    prefix = root.prefix
    is_mounted = root.scheme == "file"

    def write_file(path: str, mtime_micros: int, data: bytes) -> None:
        if ".." in path.split("/"):
            raise ValueError(f"{path!r} leads out of the folder being restored.")
        target_path = prefix + path
        folder = target_path.rpartition("/")[0]
        staging_path = f"{folder}/.{uuid.uuid4().hex}" if is_mounted else target_path
        fs.create_dir(folder)
        with fs.open_output_stream(staging_path, compression=None) as stream:
            stream.write(data)
        if is_mounted:
            os.utime(staging_path, ns=(mtime_micros * 1000, mtime_micros * 1000))
            fs.move(staging_path, target_path)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, mtime_micros, data in zip(*batch.columns):
                write_file(path.as_py(), mtime_micros.as_py(), data.as_buffer())
            yield batch.select(["file_path"])

    root.make_folder()
    files_df = archive_df.select(
        "file_path",
        epoch_micros(quoted_col("modified_ts")).alias("micros"),
        quoted_col(content_col).cast("binary").alias("data"),
    )
    files_df.mapInArrow(write_batches, "file_path string").write.format("noop").mode(
        "append"
    ).save()
    if not is_mounted:
        _set_modification_times(files_df.select("file_path", "micros"), root)


def _set_modification_times(files_df: DataFrame, root: Location) -> None:
    """Set modification times from the driver, as Python workers lack the required Hadoop client."""
    spark = files_df.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(root.uri).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    for index, (relative_path, mtime_micros) in enumerate(files_df.toLocalIterator()):
        path = hadoop_path((root / relative_path).uri)
        fs.setTimes(path, mtime_micros // 1000, -1)
        if (
            not index
            and fs.getFileStatus(path).getModificationTime() // 1000
            != mtime_micros // 10**6
        ):
            raise ConfigError(
                f"{root.uri} cannot keep the modification times of files."
            )
