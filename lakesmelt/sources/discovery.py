"""Discover the input files for a run."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesmelt.errors import ConfigError
from lakesmelt.functions.paths import matches_glob, parent_folder
from lakesmelt.functions.times import epoch_micros
from lakesmelt.operators.columns import rename_columns
from lakesmelt.scratch import checkpoint_and_count
from lakesmelt.session import task_slots
from lakesmelt.settings import Settings, as_date, validate_choice, is_on, require_keys
from lakesmelt.sources import listing
from lakesmelt.sources.properties import get_file_extension
from lakesmelt.storage import Location, escape_glob, is_absolute

DISCOVERY_TYPES = ("flat", "date_hierarchy", "recursive")

# Task sizing: the estimated cost of opening a file, and the min and max bytes read per task.
_OPEN_COST_BYTES = 32 * 1024
_MIN_TASK_BYTES = 4 * 1024**2
_MAX_TASK_BYTES = 128 * 1024**2


@dataclass(frozen=True)
class FileSet:
    """A set of files under `root`: their `listing` and the parameters Spark needs to scan them.

    Spark receives folders and filters instead of individual paths, so this scales to any size.
    """

    root: Location
    listing: DataFrame
    count: int
    paths: Sequence[str]
    scan_options: Settings = field(default_factory=dict)
    scan_filter: Column | None = None
    size_bytes: int = 0
    is_flat: bool = False

    def spread(self, df: DataFrame, reads_content: bool = False) -> DataFrame:
        """Repartition rows representing these files, or chunks of them, by estimated read cost."""
        return repartition_files(
            df, self.count, self.size_bytes if reads_content else 0
        )

    def scan(
        self,
        spark_format: str,
        options: Settings | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the files with a Spark data source and add `file_path`."""
        reader = self.listing.sparkSession.read.options(
            **{**(options or {}), **self.scan_options}
        )
        uris = [(self.root / path).literal_uri for path in self.paths]
        df = reader.load(uris, spark_format, schema)
        if self.scan_filter is not None:
            df = df.filter(self.scan_filter)
        df = with_file_path(df, self.root)
        return filter_direct_children(df, self.paths) if self.is_flat else df


def repartition_files(df: DataFrame, file_count: int, size_bytes: int = 0) -> DataFrame:
    """Repartition based on the estimated cost of opening and reading the files."""
    cost_bytes = file_count * _OPEN_COST_BYTES + size_bytes
    bytes_per_task = min(
        max(cost_bytes / task_slots(df.sparkSession), _MIN_TASK_BYTES), _MAX_TASK_BYTES
    )
    num_partitions = math.ceil(cost_bytes / bytes_per_task)
    return df.repartition(num_partitions) if num_partitions > 1 else df.coalesce(1)


def with_file_path(df: DataFrame, root: Location) -> DataFrame:
    """Add `file_path`, relative to `root`. An existing `file_path` becomes `source_file_path`."""
    uri = F.col("_metadata.file_path")
    decoded_uri = F.url_decode(F.regexp_replace(uri, "[+]", "%2B"))
    path = F.when(uri.contains("%"), decoded_uri).otherwise(uri)
    root_prefix = f"{root.host}/{root.key}".rstrip("/") + "/"
    relative_path = F.ltrim(
        F.substr(path, F.instr(path, root_prefix) + len(root_prefix)), F.lit("/")
    )
    return rename_columns(df, {"file_path": "source_file_path"}).withColumn(
        "file_path", relative_path
    )


def filter_direct_children(df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Filter a recursive scan to files directly in `folders`; Spark prunes the rest.

    In a non-recursive scan, partition discovery would treat a subfolder such as `day=1` as a
    partition and read it instead of its sibling files.
    """
    return df.filter(
        parent_folder("file_path").isin([folder.strip("/") for folder in folders])
    )


def resolve_source_path(
    spark: SparkSession, landing: Location, source: Settings
) -> tuple[Location, str, str]:
    """Resolve `source_path` to a root, a relative folder and a file name pattern.

    Relative paths are resolved against the landing folder. A path may end in a file name or a
    glob pattern using `*` and `?`, which overrides `extension`.
    """
    source_path = source["source_path"]
    root, path = landing, source_path
    if is_absolute(source_path):
        location = Location.of(spark, source_path)
        root, path = location.volume, location.key
    path = "/".join(part for part in path.split("/") if part not in ("", "."))
    if ".." in path.split("/"):
        raise ConfigError(f"Write the source path {source_path} without `..`.")
    folder, _, name = path.rpartition("/")
    if re.search("[*?]", name) or (root / path).is_file():
        return root, folder, name
    return root, path, "*" + get_file_extension(source)


def to_path_glob(pattern: str) -> str:
    """Convert a pattern to a `pathGlobFilter`, escaping special characters except `*` and `?`."""
    return re.sub(r"[^*?]+", lambda match: escape_glob(match[0]), pattern)


def get_discovery_type(properties: Settings) -> str:
    default = "date_hierarchy" if "last_n_days" in properties else "flat"
    configured = (properties.get("discover") or {}).get("type")
    return validate_choice(configured or default, DISCOVERY_TYPES, "discovery type")


def _get_date_range(
    properties: Settings, today: date
) -> tuple[date | None, date | None]:
    config = {**properties, **(properties.get("discover") or {})}
    if config.get("begin_date") or config.get("end_date"):
        return as_date(config.get("begin_date")), as_date(config.get("end_date"))
    lookback_days = config.get("last_n_days", 1)
    return (
        None
        if lookback_days == "all"
        else listing.look_back_start(today, int(lookback_days))
    ), None


def discover(
    spark: SparkSession, landing: Location, properties: Settings, today: date
) -> FileSet:
    """Find the source files that match the configured `extension`.

    `discover.type` is `flat` for files directly in `source_path`, `recursive` to include all
    subfolders, or `date_hierarchy` for `YYYY/MM/DD` folders. Date folders are selected by either
    `last_n_days` (1 by default, or `all`; includes future dates) or `begin_date` and `end_date`.
    If none are found, the source folder itself is read unless `discover.fallback` is disabled.
    """
    require_keys(properties, "A file source", "source_path")
    root, folder, pattern = resolve_source_path(spark, landing, properties)
    discovery_type = get_discovery_type(properties)
    is_recursive = discovery_type == "recursive"

    folders = [folder]
    if discovery_type == "date_hierarchy":
        date_folders = listing.make_date_folder_finder(
            root, *_get_date_range(properties, today)
        )(folder)
        if date_folders or not is_on(
            (properties.get("discover") or {}).get("fallback", True)
        ):
            folders = [f"{folder}/{date_folder}" for date_folder in date_folders]

    files_df = listing.list_files(
        root, listing.create_source_folders_df(spark, folders), is_recursive
    )
    matched_df = files_df.filter(matches_glob("file_name", F.lit(pattern)))
    observation = Observation()
    max_mtime = epoch_micros(F.max("modified_ts")).alias("newest")
    matched_df, file_count = checkpoint_and_count(
        matched_df.observe(observation, max_mtime, F.sum("size_bytes").alias("size"))
    )

    # Files that arrive between this listing and the scan are deferred to the next run.
    cutoff_ts = F.timestamp_micros(F.lit((observation.get["newest"] or 0) + 10**6))
    is_before_cutoff = F.col("_metadata.file_modification_time") < cutoff_ts
    options = {"pathGlobFilter": to_path_glob(pattern), "recursiveFileLookup": True}
    size_bytes = observation.get["size"] or 0
    return FileSet(
        root,
        matched_df,
        file_count,
        folders,
        options,
        is_before_cutoff,
        size_bytes,
        not is_recursive,
    )
