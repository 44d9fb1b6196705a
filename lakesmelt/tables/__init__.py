"""Parquet tables registered in Spark's catalog, with crash-safe writes."""

from lakesmelt.tables.lake import Lake, SystemTables
from lakesmelt.tables.table import Retry, Table, Write

__all__ = ["Lake", "Retry", "SystemTables", "Table", "Write"]
