"""DDL that keeps a table's catalog entry in sync with its versions."""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lakesmelt.errors import ConfigError
from lakesmelt.functions.basics import quoted
from lakesmelt.functions.masks import build_mask_expressions
from lakesmelt.storage import Location
from lakesmelt.tables.versions import NULL_PARTITION, WHOLE_TABLE, Version, Versions

# The last version that changed the catalog entry. Appends without new columns do not update it.
_VERSION_PROPERTY = "lakesmelt.version"


class CatalogEntry:
    """An external Parquet table. If it has masks, `<name>` is a view over `<name>_unmasked`."""

    def __init__(
        self, spark: SparkSession, lake_root: Location, database: str, table: str
    ):
        self._spark = spark
        self._database = database
        self._database_folder = lake_root / database
        self._unmasked_name = f"{quoted(database)}.{quoted(table + '_unmasked')}"
        self._shown = Version()
        self._lock = threading.RLock()
        self.name = f"{quoted(database)}.{quoted(table)}"
        self.folder = self._database_folder / table
        self.versions = Versions(self.folder)

    def current(self) -> Version:
        """Return the latest version, first publishing it if another writer claimed it.

        This completes the commit of a writer that failed after claiming a version, and
        re-registers the table in a catalog that does not persist across sessions.
        """
        with self._lock:
            while (latest := self.versions.latest()) != self._shown:
                self._publish(latest, *self._found_in_catalog())
            return latest

    def commit(self, version: Version) -> bool:
        """Claim and publish the next version. Return False on a version conflict."""
        with self._lock:
            base = self.current()
            if version.number != base.number + 1:
                return False
            if (
                not base.number
                and self.is_listed()
                and not self.versions.latest().number
            ):
                raise ConfigError(
                    f"{self.name} was not created by this lake and is read-only."
                )
            if not self.versions.claim(version):
                return False
            self._publish(
                version, base, self._stored_name(base) if base.number else None
            )
            self.current()
            return True

    def attach(self, data_location: Location, columns: str | None) -> None:
        """Register externally managed Parquet files under this table name."""
        self._create_database()
        columns_ddl = f"({columns})" if columns else ""
        location = _to_sql_literal(data_location.uri)
        self._spark.sql(
            f"CREATE TABLE {self.name} {columns_ddl} USING parquet LOCATION {location} "
            + format_table_properties({_VERSION_PROPERTY: 0})
        )

    def is_foreign(self) -> bool:
        """Return whether the table is in the catalog but was not created or attached by a lake."""
        if self.versions.latest().number or not self.is_listed():
            return False
        _, backing_table = self._found_in_catalog()
        return _VERSION_PROPERTY not in self._properties_of(backing_table)

    def is_listed(self) -> bool:
        return self._spark.catalog.tableExists(self.name)

    def properties(self) -> dict[str, str]:
        with self._lock:
            return self._properties_of(self._stored_name(self.current()))

    def set_properties(self, properties: Mapping[str, str]) -> None:
        with self._lock:
            self._set_properties_of(self._stored_name(self.current()), properties)

    def _properties_of(self, table: str) -> dict[str, str]:
        return dict(self._spark.sql(f"SHOW TBLPROPERTIES {table}").collect())

    def _set_properties_of(self, table: str, properties: Mapping[str, object]) -> None:
        self._spark.sql(
            f"ALTER TABLE {table} SET {format_table_properties(properties)}"
        )

    def _stored_name(self, version: Version) -> str:
        return self._unmasked_name if version.masks else self.name

    def _found_in_catalog(self) -> tuple[Version, str | None]:
        """Return the version published in the catalog and the name of its backing table."""
        for table in (self._unmasked_name, self.name):
            if self._spark.catalog.tableExists(table):
                version_number = int(
                    self._properties_of(table).get(_VERSION_PROPERTY, 0)
                )
                return self.versions.read(version_number), table
        return Version(), None

    def _publish(
        self, version: Version, published: Version, backing_table: str | None
    ) -> None:
        """Update the catalog from `published` to `version`. Every step is idempotent."""
        self._move_files(version)
        self.versions.note_write_id(version)
        table = self._stored_name(version)
        if backing_table is None:
            published = self._create(table, version, {})
        elif version.masks and backing_table != table:
            self._spark.sql(f"ALTER TABLE {backing_table} RENAME TO {table}")

        if version.layout != published.layout:
            self._alter(table, version, published)
        if backing_table is not None:
            self._spark.catalog.refreshTable(table)
        self._shown = version

    def _move_files(self, version: Version) -> None:
        """Move a staged append into place, as one subfolder or file by file into its partitions."""
        if version.staged == version.written:
            return
        staged = self.folder / version.staged
        prefix = version.file_prefix
        if not prefix:
            _move_idempotently(staged, self.folder / version.written)
            return
        for subfolder in staged.names():
            if partition_folder := version.folders.get(subfolder.partition("=")[2]):
                for name in (staged / subfolder).names():
                    if name.startswith("part-"):
                        _move_idempotently(
                            staged / subfolder / name,
                            self.folder / partition_folder / (prefix + name),
                        )

    def _create_database(self) -> None:
        location = _to_sql_literal(self._database_folder.uri)
        database = quoted(self._database)
        self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")

    def _create(
        self, table: str, version: Version, properties: Mapping[str, str]
    ) -> Version:
        """Create the catalog entry and return its state, which has no partitions or masks yet."""
        if version.partition_by:
            published = Version(columns=version.columns)
            layout = f"PARTITIONED BY ({quoted(version.partition_by)}) {self._location('data')}"
        else:
            unmasked = Version(columns=version.columns, folders=version.folders)
            published = unmasked if version.masks else version
            location = self._location(version.folders[WHOLE_TABLE])
            layout = f"OPTIONS (recursiveFileLookup true) {location}"
        self._create_database()
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({version.schema.toDDL()}) USING parquet {layout} "
            + format_table_properties(
                {**properties, _VERSION_PROPERTY: published.number}
            )
        )
        return published

    def _alter(self, table: str, version: Version, published: Version) -> None:
        if version.columns != published.columns and not self._add_columns(
            table, version
        ):
            # The table is external, so dropping and recreating it preserves its data files.
            properties = self._properties_of(table)
            self._spark.sql(f"DROP TABLE {table}")
            published = self._create(table, version, properties)
        if version.masks and (version.masks, version.columns) != (
            published.masks,
            published.columns,
        ):
            columns = ", ".join(
                build_mask_expressions(version.schema.names, version.masks)
            )
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {self.name} AS SELECT {columns} FROM {table}"
            )
        self._point_at_folders(table, version, published.folders)
        self._set_properties_of(table, {_VERSION_PROPERTY: version.number})

    def _add_columns(self, table: str, version: Version) -> bool:
        """Add new top-level columns.

        Return False if an existing column changed, which ALTER TABLE does not support.
        """
        current_types = dict(self._spark.table(table).dtypes)
        target_types = {
            field.name: field.dataType.simpleString() for field in version.schema
        }
        if not current_types.items() <= target_types.items():
            return False
        if new_fields := [
            field for field in version.schema if field.name not in current_types
        ]:
            self._spark.sql(
                f"ALTER TABLE {table} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        return True

    def _point_at_folders(
        self, table: str, version: Version, old_folders: Mapping[str, str]
    ) -> None:
        def format_partition(value: str) -> str:
            if value == WHOLE_TABLE:
                return ""
            literal = "NULL" if value == NULL_PARTITION else _to_sql_literal(value)
            return f"PARTITION ({quoted(version.partition_by)} = {literal})"

        new_folders = version.folders
        added = {
            value
            for value in new_folders
            if value not in old_folders and value != WHOLE_TABLE
        }
        if added:
            add_specs = " ".join(
                f"{format_partition(v)} {self._location(new_folders[v])}"
                for v in sorted(added)
            )
            self._spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {add_specs}")
        for value, folder in new_folders.items():
            if value not in added and old_folders.get(value) != folder:
                location = self._location(folder)
                self._spark.sql(
                    f"ALTER TABLE {table} {format_partition(value)} SET {location}"
                )
        drop_specs = ", ".join(
            format_partition(value) for value in old_folders if value not in new_folders
        )
        if drop_specs:
            self._spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {drop_specs}")

    def _location(self, folder: str) -> str:
        return f"LOCATION {_to_sql_literal((self.folder / folder).uri)}"


def _move_idempotently(source: Location, destination: Location) -> None:
    """Move `source` to `destination` unless this or another writer has already moved it."""
    try:
        if not destination.exists():
            source.move_to(destination)
    except OSError:
        if not destination.exists():
            raise


def format_table_properties(properties: Mapping[str, object]) -> str:
    pairs = (
        f"{_to_sql_literal(key)} = {_to_sql_literal(str(value))}"
        for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({', '.join(pairs)})"


def _to_sql_literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping `${` to prevent Spark variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"
