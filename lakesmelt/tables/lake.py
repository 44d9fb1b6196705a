"""Table name resolution and storage locations for the lake."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lakesmelt.errors import ConfigError
from lakesmelt.storage import Location
from lakesmelt.tables.catalog import CatalogEntry
from lakesmelt.tables.foreign import ForeignTable
from lakesmelt.tables.properties import DEFAULT_PROPERTIES
from lakesmelt.tables.table import Table

LocationLike = str | os.PathLike | Location

_TABLE_NAME = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)
_SESSION_CATALOG = "spark_catalog"


@dataclass(frozen=True)
class SystemTables:
    """Names of the audit and control tables shared by all jobs in a lake."""

    run_history: str = "audit.run_history"
    error_logs: str = "audit.error_logs"
    code_logs: str = "audit.code_logs"
    quality_exceptions: str = "audit.data_quality_exceptions"
    quality_summary: str = "audit.data_quality_summary"
    file_config: str = "control.file_config"
    load_plans: str = "control.load_plans"
    load_tracker: str = "control.load_tracker"
    quarantined_lines: str = "control.quarantined_lines"
    deliveries: str = "control.deliveries"


class Lake:
    """A set of tables under a `root` directory, with a `landing` directory for source files.

    The table `lake.silver.txns` is registered as `<prefix>lake__silver.txns` in Spark's catalog,
    so any Spark job can query it. The `prefix` isolates environments that share a metastore.

    A three-part name that starts with one of the session's catalogs is used unchanged. These
    tables, like tables created by other tools, are written through their catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: LocationLike,
        landing: LocationLike | None = None,
        prefix: str = "",
        system: SystemTables = SystemTables(),
    ):
        self.spark = spark
        self.root = Location.of(spark, root)
        self.landing = Location.of(spark, landing) if landing else self.root / "landing"
        self.prefix = prefix
        self.system = system
        self._entries: dict[tuple[str, str], CatalogEntry] = {}

    def table(
        self,
        name: str,
        masks: Mapping[str, str] | None = None,
        properties: Mapping[str, str] | None = None,
        partition_by: str | None = None,
    ) -> Table | ForeignTable:
        """Return a handle to a table that may not exist yet. `properties` extend the defaults."""
        required_properties = {**DEFAULT_PROPERTIES, **(properties or {})}
        entry = self._entry(name)
        if not self._names_a_catalog(name) and not entry.is_foreign():
            return Table(
                self.spark, name, entry, masks or {}, required_properties, partition_by
            )
        if masks:
            raise ConfigError(f"The lake does not own {name}, and cannot mask it.")
        return ForeignTable(
            self.spark, self._spelled(name), required_properties, partition_by
        )

    def attach(
        self, name: str, parquet_path: LocationLike, columns: str | None = None
    ) -> None:
        """Register existing Parquet files as a table. The files are never modified."""
        self._entry(name).attach(Location.of(self.spark, parquet_path), columns)

    def sql_name(self, name: str) -> str:
        """Return a table's SQL identifier. Unknown names pass through for Spark to resolve."""
        return self._spelled(name) if self._has(name) else name

    def exists(self, name: str) -> bool:
        return self._has(name) or self._is_known_to_spark(name)

    def read(self, name: str) -> DataFrame:
        """Read a lake table with masks applied, or any other table or view Spark can resolve."""
        if self._has(name):
            return self.table(name).read()
        if not self._is_known_to_spark(name):
            raise ConfigError(f"Table {name} does not exist.")
        return self.spark.table(name)

    def _names_a_catalog(self, name: str) -> bool:
        catalog, *rest = name.split(".")
        is_configured = (
            self.spark.conf.get(f"spark.sql.catalog.{catalog}", None) is not None
        )
        return len(rest) == 2 and (is_configured or catalog.lower() == _SESSION_CATALOG)

    def _spelled(self, name: str) -> str:
        return name if self._names_a_catalog(name) else self._entry(name).name

    def _has(self, name: str) -> bool:
        return _TABLE_NAME.fullmatch(name) is not None and self.table(name).exists()

    def _is_known_to_spark(self, name: str) -> bool:
        try:
            return self.spark.catalog.tableExists(name)
        except AnalysisException as error:
            # Spark raises this when a three-part name starts with an unknown catalog.
            if error.getCondition() == "REQUIRES_SINGLE_PART_NAMESPACE":
                return False
            raise

    def _entry(self, name: str) -> CatalogEntry:
        if not _TABLE_NAME.fullmatch(name):
            raise ConfigError(
                f"{name!r} is not a table name such as catalog.schema.table."
            )
        *namespace, table = name.lower().split(".")
        key = (self.prefix + ("__".join(namespace) or "default"), table)
        return self._entries.setdefault(key, CatalogEntry(self.spark, self.root, *key))
