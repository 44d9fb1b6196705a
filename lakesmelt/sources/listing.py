"""Folder listings as DataFrames, built on executors without opening any files.

Spark's built-in file sources skip empty files, which audits and trackers must account for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from datetime import date, timedelta

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.functions import paths
from lakesmelt.functions.basics import null_if_empty
from lakesmelt.functions.times import from_epoch_micros
from lakesmelt.session import create_local_df, task_slots
from lakesmelt.storage import Location

_ENTRY_SCHEMA = (
    "source string, path string, is_folder boolean, size_bytes bigint, seconds bigint"
)

# A recursive listing is repartitioned at this many folder levels: year, month and day.
_REPARTITION_LEVELS = 3

# Missing or inaccessible folders count as empty. Other errors may be transient and are raised.
_INACCESSIBLE_PATH_ERRORS = (FileNotFoundError, NotADirectoryError, PermissionError)


def create_source_folders_df(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """Create the input for a listing: a `source` column of folders relative to its root."""
    return create_local_df(
        spark, ({"source": name.strip("/")} for name in folders), "source string"
    )


def _opened(
    root: Location, entries_df: DataFrame, recursive: bool = False
) -> DataFrame:
    """Expand each folder entry into its children, passing file entries through unchanged."""
    fs, base = root.fs, root.prefix

    def list_children(source: str, folder: str) -> Iterator[dict]:
        try:
            file_infos = fs.get_file_info(arrow_fs.FileSelector(base + folder))
        except _INACCESSIBLE_PATH_ERRORS:
            return
        # Skip hidden files and folders, as Spark's readers do.
        for entry in (
            info for info in file_infos if not info.base_name.startswith(("_", "."))
        ):
            path = entry.path[len(base) :]
            is_folder = entry.type == arrow_fs.FileType.Directory
            yield {
                "source": source,
                "path": path,
                "is_folder": is_folder,
                "size_bytes": entry.size,
                "seconds": (entry.mtime_ns or 0) // 10**9,
            }
            if is_folder and recursive:
                yield from list_children(source, path)

    def expand_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter([not flag for flag in batch["is_folder"].to_pylist()])
            for folder in batch.filter(batch["is_folder"]).to_pylist():
                children = list(list_children(folder["source"], folder["path"]))
                yield from pa.Table.from_pylist(children, batch.schema).to_batches(
                    10_000
                )

    return entries_df.mapInArrow(expand_folders, _ENTRY_SCHEMA)


def _as_entries(folders_df: DataFrame) -> DataFrame:
    path_column = "folder" if "folder" in folders_df.columns else "source"
    null_columns = ("BIGINT(NULL) AS size_bytes", "BIGINT(NULL) AS seconds")
    return folders_df.selectExpr(
        "source", f"{path_column} AS path", "true AS is_folder", *null_columns
    )


def _repartition_by_path(entries_df: DataFrame) -> DataFrame:
    return entries_df.repartition(task_slots(entries_df.sparkSession), "path")


def list_files(
    root: Location, folders_df: DataFrame, recursive: bool = False
) -> DataFrame:
    """List the files in each `source` folder, or in `folder` if that column is also present.

    Returns `source`, `file_path`, `file_name`, `size_bytes` and `modified_ts` (UTC, truncated to
    seconds). Paths are relative to `root`.
    """
    entries_df = _opened(root, _as_entries(folders_df))
    if recursive:
        for level in range(1, _REPARTITION_LEVELS + 1):
            entries_df = _opened(
                root,
                _repartition_by_path(entries_df),
                recursive=level == _REPARTITION_LEVELS,
            )
    return entries_df.filter("NOT is_folder").select(
        "source",
        F.col("path").alias("file_path"),
        paths.file_name("path").alias("file_name"),
        "size_bytes",
        from_epoch_micros(F.col("seconds") * 10**6).alias("modified_ts"),
    )


def list_subfolders(root: Location, folders_df: DataFrame) -> DataFrame:
    """List the immediate subfolders of each `source` folder, returned in a `source` column."""
    subfolders_df = _opened(root, _as_entries(folders_df)).filter("is_folder")
    return _repartition_by_path(subfolders_df).selectExpr("path AS source")


def look_back_start(today: date, days: int = 1) -> date:
    """Return the first day of a lookback window that ends on `today`, inclusive."""
    return today - timedelta(days=days - 1)


def make_date_folder_finder(
    root: Location, start_date: date | None, end_date: date | None = None
) -> Callable[[str], list[str]]:
    """Return a function listing a source's `YYYY/MM/DD` folders in the date range, newest first.

    Years and months outside the range are pruned. Executors can run the function without
    having this package installed.
    """
    fs, base = root.fs, root.prefix
    lower_bound = (
        start_date.isoformat().replace("-", "/") if start_date else "0000/00/00"
    )
    upper_bound = end_date.isoformat().replace("-", "/") if end_date else "9999/99/99"

    def list_numeric_folders(folder: str, digits: int) -> list[str]:
        try:
            file_infos = fs.get_file_info(
                arrow_fs.FileSelector(base + folder.strip("/"))
            )
        except _INACCESSIBLE_PATH_ERRORS:
            return []
        names = (
            info.base_name
            for info in file_infos
            if info.type == arrow_fs.FileType.Directory
        )
        return [
            name
            for name in names
            if len(name) == digits and name.isascii() and name.isdigit()
        ]

    def find_date_folders(source: str) -> list[str]:
        date_paths = [""]
        for digits in (4, 2, 2):
            child_paths = (
                f"{parent}/{name}".lstrip("/")
                for parent in date_paths
                for name in list_numeric_folders(f"{source}/{parent}", digits)
            )
            date_paths = [
                path
                for path in child_paths
                if lower_bound[: len(path)] <= path <= upper_bound[: len(path)]
            ]
        return sorted(date_paths, reverse=True)

    return find_date_folders


def list_dated_folders(
    root: Location,
    sources_df: DataFrame,
    start_date: date | None,
    end_date: date | None = None,
) -> DataFrame:
    """List each source's `YYYY/MM/DD` folders in the date range, in a `folder` column.

    A source with no matching folders yields one row with `folder` set to the source itself.
    """
    find_date_folders = make_date_folder_finder(root, start_date, end_date)
    schema = pa.schema({"source": pa.string(), "folder": pa.string()})

    def expand_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (
            name for batch in batches for name in batch["source"].to_pylist()
        ):
            folders = [f"{source}/{path}" for path in find_date_folders(source)] or [
                source
            ]
            yield pa.record_batch([[source] * len(folders), folders], schema=schema)

    return sources_df.select("source").mapInArrow(
        expand_sources, "source string, folder string"
    )


def list_dated_files(root: Location, folders_df: DataFrame) -> DataFrame:
    """Run `list_files` on the output of `list_dated_folders`, adding each file's `folder_day`."""
    relative_folder = F.substr(paths.parent_folder("file_path"), F.length("source") + 2)
    repartitioned_df = folders_df.repartition(
        task_slots(folders_df.sparkSession), "folder"
    )
    return list_files(root, repartitioned_df).withColumn(
        "folder_day", null_if_empty(relative_folder)
    )
