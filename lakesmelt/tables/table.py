"""Append, overwrite and merge operations for lake tables.

Every write is staged in a new directory and then committed. An interrupted job therefore leaves
existing data readable, and a table can be overwritten from its own data. No files are deleted.
"""

from __future__ import annotations

import logging
import random
import time
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cache, partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from lakesmelt.errors import AmbiguousMergeError, ConfigError, MergeError, WriteConflict
from lakesmelt.functions.masks import build_mask_expressions
from lakesmelt.operators.merge import Merge, MergeJoin
from lakesmelt.scratch import (
    Counted,
    fits_broadcast,
    materialized,
    scratch_scope,
    write_parquet,
)
from lakesmelt.session import create_empty_df
from lakesmelt.storage import Location
from lakesmelt.tables.catalog import CatalogEntry
from lakesmelt.tables.partitions import find_affected_partitions, write_partitions
from lakesmelt.tables.properties import diff_properties
from lakesmelt.tables.schema import (
    is_schema_compatible,
    conform_to_schema,
    merge_schemas,
)
from lakesmelt.tables.versions import WHOLE_TABLE, Version

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Retry:
    """Retry policy for write conflicts in a merge: maximum attempts and wait range in seconds."""

    tries: int = 10
    min_wait: float = 5.0
    max_wait: float = 60.0


@dataclass(frozen=True)
class Write:
    """The result of a write.

    `source_count` is the number of input rows. `row_count` is the number of rows written,
    including any existing rows that were rewritten. Both are counted during the write;
    `read_back` reads the written rows from storage. `is_replay` means that an earlier call with
    the same write ID already performed the write.
    """

    source_count: int
    row_count: int
    read_back: Callable[[], DataFrame]
    is_replay: bool = False


@dataclass(frozen=True)
class Table:
    """A named table, with the masks, properties and partition column to apply on write.

    Every write takes an optional `write_id`, which is committed with the data. A second write with
    the same ID is a no-op, making restarts and replays idempotent.

    `partition_by` names a date or integer column and applies only at table creation. Use it for
    large merge targets, so that a merge rewrites only the affected partitions.
    """

    spark: SparkSession
    name: str
    entry: CatalogEntry
    masks: Mapping[str, str] = field(default_factory=dict)
    required_properties: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None

    def exists(self) -> bool:
        return self.entry.current().number > 0 or self.entry.is_listed()

    def read(self) -> DataFrame:
        """Read the table with column masks applied."""
        self.entry.current()
        return self.spark.table(self.entry.name)

    def read_unmasked(self) -> DataFrame:
        """Read the table without masks. Intended for jobs authorized to access raw values."""
        version = self.entry.current()
        return self._stored(version) if version.masks else self.read()

    def append_folder(self) -> Location | None:
        """Return the directory that appends write to, or None if there is no committed version.

        Overwrites, merges with updates and compactions each start a new directory.
        """
        version = self.entry.current()
        if version.partition_by:
            raise ConfigError(f"The partitions of {self.name} lie in many folders.")
        return (
            self.entry.folder / version.folders[WHOLE_TABLE] if version.number else None
        )

    def stored_masks(self) -> dict[str, str]:
        return self.entry.current().masks

    def find_write(self, write_id: str | None) -> Write | None:
        """Return the write committed with `write_id`, if any."""
        if write_id is None:
            return None
        self.entry.current()
        version = self.entry.versions.made_by(write_id)
        return version and replace(self._outcome(version), is_replay=True)

    def holds(self, write_id: str) -> bool:
        return self.find_write(write_id) is not None

    def properties(self) -> dict[str, str]:
        if not self.exists():
            raise ConfigError(f"Table {self.name} does not exist.")
        return self.entry.properties()

    def sync_properties(self) -> dict[str, str]:
        """Set any required properties that are missing or differ, and return the changes."""
        return self._set_properties(self.properties())

    def apply_masks(self) -> None:
        """Apply the configured masks to an existing table in a metadata-only commit."""
        while (
            base := self.entry.current()
        ).number and self.masks.items() - base.masks.items():
            self.entry.commit(self._next_version(base, base.schema))

    def mark(self, write_id: str) -> None:
        """Record a write ID on an existing table in a metadata-only commit."""
        while (base := self.entry.current()).number and not self.holds(write_id):
            self.entry.commit(
                replace(self._next_version(base, base.schema), write_id=write_id)
            )

    def append(
        self, df: DataFrame, write_id: str | None = None, skip_empty: bool = False
    ) -> Write | None:
        """Append rows, creating the table or evolving its schema as needed.

        An append only adds files, so it does not conflict with concurrent data changes. With
        `skip_empty`, an empty input leaves the table unchanged and returns None.
        """
        base = self.entry.current()
        if previous_write := self.find_write(write_id):
            return previous_write
        staged = self._stage(base, df, write_id)
        if skip_empty and not staged.source_rows:
            return None
        while not self.entry.commit(version := self._adding(base, staged)):
            base = self.entry.current()
        return self._finished(version)

    def overwrite(self, df: DataFrame, write_id: str | None = None) -> Write:
        """Replace all rows. Existing columns missing from `df` are kept and filled with nulls."""
        base = self.entry.current()
        if previous_write := self.find_write(write_id):
            return previous_write
        return self._commit(
            _build_overwrite_version(base, self._stage(base, df, write_id))
        )

    def merge(
        self,
        source_df: DataFrame,
        merge: Merge,
        write_id: str | None = None,
        retry: Retry = Retry(),
    ) -> Write | None:
        """Merge rows into the table, creating it if needed. Return None for an empty source.

        On a write conflict, the merge is retried against the latest version. Any other failure
        is raised immediately as a `MergeError`.
        """
        source_df = merge.latest_rows(source_df)
        materialize_source = cache(partial(materialized, source_df))

        def merge_once(attempt: int) -> Write | None:
            base = self.entry.current()
            if previous_write := self.find_write(write_id):
                return previous_write
            if not base.number:
                return self._create_by_merge(base, source_df, merge, write_id)
            return self._merge_into(
                base, materialize_source(), merge, write_id, attempt
            )

        with scratch_scope():
            return self._with_retries(merge_once, retry)

    def compact(self) -> Write:
        """Rewrite the table to compact small files, such as those left by many small appends."""
        base = self.entry.current()
        if not base.number:
            raise ConfigError(f"Table {self.name} does not exist.")
        staged = self._stage(base, self._stored(base).hint("rebalance"), None)
        return self._commit(_build_overwrite_version(base, staged))

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories from superseded, failed or in-progress writes.

        These are safe to delete only while no jobs are running.
        """
        referenced_dirs = {
            folder.split("/")[1] for folder in self.entry.current().folders.values()
        }
        data_dir = self.entry.folder / "data"
        return [
            (data_dir / name).uri
            for name in data_dir.names()
            if name not in referenced_dirs
        ]

    def _with_retries(
        self, write_fn: Callable[[int], Write | None], retry: Retry
    ) -> Write | None:
        for attempt in count(1):
            try:
                return write_fn(attempt)
            except MergeError:
                raise
            except Exception as error:
                if not isinstance(error, WriteConflict) or attempt >= retry.tries:
                    raise MergeError(self.name, attempt, error) from error
            delay = random.uniform(retry.min_wait, retry.max_wait)
            logger.warning(
                "Another writer changed %s; merging again in %.1f s.", self.name, delay
            )
            time.sleep(delay)

    def _create_by_merge(
        self, base: Version, source_df: DataFrame, merge: Merge, write_id: str | None
    ) -> Write | None:
        if not merge.insert:
            raise ConfigError(f"Table {self.name} does not exist.")
        staged = self._stage(base, merge.new_rows(source_df), write_id)
        return (
            self._commit(_build_overwrite_version(base, staged))
            if staged.source_rows
            else None
        )

    def _merge_into(
        self,
        base: Version,
        source: Counted,
        merge: Merge,
        write_id: str | None,
        attempt: int,
    ) -> Write | None:
        if not source.row_count:
            logger.info("Nothing to merge into %s.", self.name)
            return None
        row_counts = base.max_rows, source.row_count
        join = MergeJoin(
            self._stored(base), source.rows, merge, *row_counts, fits_broadcast(source)
        )
        if (partitions := find_affected_partitions(base, join)) is not None:
            join = replace(join, target=self._stored(base, partitions))
        if (ambiguous := join.ambiguous_matches()) is not None:
            raise AmbiguousMergeError(self.name, attempt, ambiguous)
        if merge.update:
            version = _build_overwrite_version(
                base, self._stage(base, join.merged(), write_id), partitions
            )
        else:
            version = self._adding(base, self._stage(base, join.inserted(), write_id))
        return self._commit(replace(version, source_rows=source.row_count))

    def _stage(self, base: Version, df: DataFrame, write_id: str | None) -> Version:
        """Write `df` to a staging directory and return an uncommitted version of only that data."""
        if not self.entry.folder.renames_folders:
            raise ConfigError(
                f"Only a catalog can hold {self.name} without atomic folder renames."
            )
        version = self._next_version(base, df.schema)
        df = conform_to_schema(df, version.schema)
        staging_dir = f"data/{uuid.uuid4().hex}"
        location = self.entry.folder / staging_dir
        if version.partition_by:
            row_count, partition_dirs = write_partitions(
                df, version.partition_by, location
            )
            folders = {
                value: f"{staging_dir}/{name}" for value, name in partition_dirs.items()
            }
        else:
            row_count = write_parquet(df, location)
            folders = {WHOLE_TABLE: staging_dir}
        version = replace(
            version, folders=folders, staged=staging_dir, written=staging_dir
        )
        return replace(
            version, write_id=write_id, source_rows=row_count, written_rows=row_count
        )

    def _next_version(self, base: Version, incoming_schema: StructType) -> Version:
        schema = merge_schemas(base.schema, incoming_schema)
        masks = {**base.masks, **self.masks}
        build_mask_expressions(schema.names, masks)
        partition_col = base.partition_by if base.number else self.partition_by
        eligible_cols = [
            f.name for f in schema if isinstance(f.dataType, DateType | IntegralType)
        ]
        if partition_col and partition_col not in eligible_cols:
            raise ConfigError(
                f"Partition column {partition_col} of {self.name} is no date or integer."
            )
        number = base.number + 1
        return Version(
            number,
            schema.jsonValue(),
            partition_col,
            base.folders,
            masks,
            base.max_rows,
        )

    def _adding(self, base: Version, staged: Version) -> Version:
        """Build the next version by appending the staged files to `base`."""
        if staged.write_id and self.holds(staged.write_id):
            raise WriteConflict(
                f"Another writer has made write {staged.write_id} to {self.name}."
            )
        version = self._next_version(base, staged.schema)
        has_same_partitioning = version.partition_by == staged.partition_by
        if not has_same_partitioning or not is_schema_compatible(
            staged.schema, version.schema
        ):
            raise WriteConflict(
                f"Another writer gave {self.name} other types or partitions."
            )
        append_dir = staged.staged.replace(
            "data", base.folders.get(WHOLE_TABLE, "data"), 1
        )
        return replace(
            staged,
            number=version.number,
            columns=version.columns,
            masks=version.masks,
            max_rows=base.max_rows + staged.written_rows,
            folders={**staged.folders, **base.folders},
            written=None if version.partition_by and base.folders else append_dir,
        )

    def _commit(self, version: Version) -> Write:
        if not self.entry.commit(version):
            raise WriteConflict(f"Another writer changed {self.name} in the meantime.")
        return self._finished(version)

    def _finished(self, version: Version) -> Write:
        self._set_properties(self.entry.properties() if version.number > 1 else {})
        return self._outcome(version)

    def _set_properties(self, current: Mapping[str, str]) -> dict[str, str]:
        changes = diff_properties(current, self.required_properties)
        if changes:
            self.entry.set_properties(changes)
        return changes

    def _outcome(self, version: Version) -> Write:
        def read_back() -> DataFrame:
            if version.file_prefix:
                has_file_prefix = F.col("_metadata.file_name").startswith(
                    version.file_prefix
                )
                return self._stored(version).filter(has_file_prefix)
            # Exclude later appends, which are stored in subdirectories or in prefixed files.
            folders = [version.written] if version.written else []
            return self._scan(version, folders, bool(version.partition_by), "part-*")

        return Write(version.source_rows, version.written_rows, read_back)

    def _stored(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of `version` that is unaffected by later writes."""
        selected = version.folders if partitions is None else partitions
        return self._scan(
            version, (version.folders[v] for v in selected if v in version.folders)
        )

    def _scan(
        self,
        version: Version,
        folders: Iterable[str],
        recursive: bool = True,
        file_glob: str = "*",
    ) -> DataFrame:
        paths = [(self.entry.folder / folder).literal_uri for folder in folders]
        if not paths:
            return create_empty_df(self.spark, version.schema)
        reader = self.spark.read.schema(version.schema)
        return reader.parquet(
            *paths, recursiveFileLookup=recursive, pathGlobFilter=file_glob
        )


def _build_overwrite_version(
    base: Version, staged: Version, partitions: Collection[str] | None = None
) -> Version:
    """Build a version in which staged files replace the given partitions, or the whole table."""
    replaced = base.folders if partitions is None else partitions
    retained_dirs = {
        value: folder for value, folder in base.folders.items() if value not in replaced
    }
    max_rows = staged.written_rows + (base.max_rows if retained_dirs else 0)
    return replace(
        staged, folders={**retained_dirs, **staged.folders}, max_rows=max_rows
    )
