"""Accessors for the source `properties` common to all formats."""

from __future__ import annotations

from pyspark.sql.types import StructType

from lakesmelt.settings import Settings


def get_file_extension(properties: Settings) -> str:
    """Return the source's required file extension (case-sensitive); `*.csv` means `.csv`."""
    return (properties.get("extension") or "").removeprefix("*")


def get_reader_options(properties: Settings) -> Settings:
    """Return the Spark reader `options` with lowercase keys."""
    return {
        key.lower(): value for key, value in (properties.get("options") or {}).items()
    }


def get_declared_schema(properties: Settings) -> StructType | None:
    return (
        StructType.fromDDL(properties["schema"]) if properties.get("schema") else None
    )
