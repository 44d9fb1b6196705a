"""Write to foreign tables, which are managed by other tools or belong to other catalogs.

All writes are delegated to Spark, so atomicity depends on the table format.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakesmelt.errors import AmbiguousMergeError, ConfigError
from lakesmelt.functions.basics import quoted
from lakesmelt.operators.merge import Merge, MergeJoin
from lakesmelt.operators.skew import build_join_condition
from lakesmelt.scratch import Counted, fits_broadcast, materialized, scratch_scope
from lakesmelt.session import session_settings
from lakesmelt.tables.catalog import format_table_properties
from lakesmelt.tables.schema import conform_to_schema, merge_schemas
from lakesmelt.tables.table import Retry, Write

# Track the IDs and row counts of recent writes. Only these can be replayed after an interruption.
_WRITES_PROPERTY = "lakesmelt.writes"
_REMEMBERED_WRITES = 32

# Inserts into the same file-based table share a staging directory, so they must run serially.
_TABLE_LOCKS: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)


@dataclass(frozen=True)
class ForeignTable:
    """The `Table` write API for a foreign table, preserving its name, partitioning and properties.

    The write ID is recorded after the write, so a run interrupted in between repeats the write.
    `default_properties` never override existing properties, and `partition_by` applies only when
    the table is created.
    """

    spark: SparkSession
    name: str
    default_properties: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    read_unmasked = read

    def stored_masks(self) -> dict[str, str]:
        return {}

    def apply_masks(self) -> None:
        """Do nothing; masking is the table owner's responsibility."""

    def append_folder(self) -> None:
        """Return None; streams read this table through its catalog rather than from a directory."""

    def properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def find_write(self, write_id: str | None) -> Write | None:
        counts = (
            self._latest_writes().get(write_id) if write_id and self.exists() else None
        )
        return counts and Write(*counts, self.read, is_replay=True)

    def holds(self, write_id: str) -> bool:
        return self.find_write(write_id) is not None

    @scratch_scope()
    def append(
        self, df: DataFrame, write_id: str | None = None, skip_empty: bool = False
    ) -> Write | None:
        """Append rows as new files, creating the table or adding columns as needed."""
        if previous_write := self.find_write(write_id):
            return previous_write
        df, row_count = materialized(
            conform_to_schema(df, merge_schemas(None, df.schema))
        )
        if skip_empty and not row_count:
            return None
        with _TABLE_LOCKS[self.name]:
            df, existing_count = self._fitted(df), self.read().count()
            df.write.insertInto(self.name)
            return self._finished(write_id, row_count, existing_count + row_count)

    @scratch_scope()
    def overwrite(self, df: DataFrame, write_id: str | None = None) -> Write:
        """Replace all rows. The input is materialized first, so it may read from this table."""
        if previous_write := self.find_write(write_id):
            return previous_write
        row_count = self._replace(df, "static")
        return self._finished(write_id, row_count, row_count)

    @scratch_scope()
    def merge(
        self,
        source_df: DataFrame,
        merge: Merge,
        write_id: str | None = None,
        retry: Retry = Retry(),
    ) -> Write | None:
        """Merge with `MERGE INTO` if supported, falling back to joins and an overwrite.

        The table format handles write conflicts, so `retry` is ignored.
        """
        if previous_write := self.find_write(write_id):
            return previous_write
        source = materialized(merge.latest_rows(source_df))
        if not source.row_count:
            return None
        if merge.insert:
            self._fitted(merge.new_rows(source.rows))
        elif not self.exists():
            raise ConfigError(f"Table {self.name} does not exist.")
        if self._merged_by_format(source.rows, merge):
            return self._finished(write_id, source.row_count, self.read().count())
        return self._finished(
            write_id, source.row_count, self._merge_by_joins(source, merge)
        )

    def _merged_by_format(self, source_df: DataFrame, merge: Merge) -> bool:
        view = f"merge_source_{uuid.uuid4().hex}"
        source_df.createTempView(view)
        try:
            self.spark.sql(merge.statement(self.name, view, source_df))
        except PySparkException as error:
            if error.getCondition() == "UNSUPPORTED_FEATURE.TABLE_OPERATION":
                return False
            raise
        finally:
            self.spark.catalog.dropTempView(view)
        return True

    def _merge_by_joins(self, source: Counted, merge: Merge) -> int:
        """Merge using joins and an overwrite, and return the table's expected row count.

        If matching rows always share a partition, only the source's partitions are rewritten.
        """
        target_df = self.read()
        columns = self.spark.catalog.listColumns(self.name)
        partition_cols = [column.name for column in columns if column.isPartition]
        can_prune = partition_cols and all(
            merge.requires_equal(name) and merge.copies_from_source(name, source.rows)
            for name in partition_cols
        )
        total_count = affected_count = target_df.count()
        if can_prune:
            partitions_df = (
                source.rows.select(*map(quoted, partition_cols)).distinct().alias("r")
            )
            target_df = target_df.alias("l").join(
                partitions_df, build_join_condition(partition_cols, True), "semi"
            )
            affected_count = target_df.count()
        join_stats = affected_count, source.row_count, fits_broadcast(source)
        join = MergeJoin(target_df, source.rows, merge, *join_stats)
        if (ambiguous := join.ambiguous_matches()) is not None:
            raise AmbiguousMergeError(self.name, 1, ambiguous)
        return (
            total_count
            - affected_count
            + self._replace(join.merged(), "dynamic" if can_prune else "static")
        )

    def _replace(self, df: DataFrame, overwrite_mode: str) -> int:
        df, row_count = materialized(self._fitted(df))
        settings = {"spark.sql.sources.partitionOverwriteMode": overwrite_mode}
        with session_settings(self.spark, settings):
            df.write.insertInto(self.name, overwrite=True)
        return row_count

    def _fitted(self, df: DataFrame) -> DataFrame:
        """Create the table or add missing columns as needed, then conform `df` to its schema."""
        if not self.exists():
            empty_df = conform_to_schema(df, merge_schemas(None, df.schema)).limit(0)
            empty_df.write.saveAsTable(self.name, partitionBy=self.partition_by)
        table_schema = self.read().schema
        if new_fields := merge_schemas(table_schema, df.schema).fields[
            len(table_schema) :
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        return conform_to_schema(df, merge_schemas(None, self.read().schema))

    def _latest_writes(self) -> dict[str, list[int]]:
        return json.loads(self.properties().get(_WRITES_PROPERTY, "{}"))

    def _finished(
        self, write_id: str | None, source_count: int, row_count: int
    ) -> Write:
        current = self.properties()
        changes = {
            key: value
            for key, value in self.default_properties.items()
            if key not in current
        }
        if write_id is not None:
            writes = [
                *self._latest_writes().items(),
                (write_id, [source_count, row_count]),
            ]
            changes[_WRITES_PROPERTY] = json.dumps(dict(writes[-_REMEMBERED_WRITES:]))
        if changes:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET {format_table_properties(changes)}"
            )
        return Write(source_count, row_count, self.read)
