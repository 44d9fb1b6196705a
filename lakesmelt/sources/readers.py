"""Registry that maps each configured file format to its reader."""

from __future__ import annotations

import re
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from lakesmelt.errors import ConfigError
from lakesmelt.settings import Settings, validate_choice, is_on, require_keys
from lakesmelt.sources.delimited import read_delimited
from lakesmelt.sources.discovery import FileSet
from lakesmelt.sources.json_files import read_json
from lakesmelt.sources.mainframe import read_ebcdic
from lakesmelt.sources.properties import get_declared_schema

Reader = Callable[[FileSet, Settings], DataFrame]


def _make_spark_reader(spark_format: str) -> Reader:
    def read(files: FileSet, properties: Settings) -> DataFrame:
        return files.scan(
            spark_format, properties.get("options"), get_declared_schema(properties)
        )

    return read


READERS: dict[str, Reader] = {
    "csv": read_delimited,
    "json": read_json,
    "parquet": _make_spark_reader("parquet"),
    "orc": _make_spark_reader("orc"),
    "xml": _make_spark_reader("xml"),
    "text": _make_spark_reader("text"),
    "binaryfile": _make_spark_reader("binaryFile"),
    "ebcdic": read_ebcdic,
}
_FORMAT_ALIASES = {"delimited": "csv", "txt": "text", "cobol": "ebcdic"}


def file_format(properties: Settings) -> str:
    """Resolve a source's format, rejecting any not in `READERS` unless `any_format` is enabled."""
    require_keys(properties, "A file source", "format")
    name = properties["format"].lower()
    supported_formats = [*READERS, *_FORMAT_ALIASES]
    if name not in supported_formats and is_on(properties.get("any_format")):
        return properties["format"]
    return _FORMAT_ALIASES.get(validate_choice(name, supported_formats, "format"), name)


def read_files(files: FileSet, properties: Settings) -> DataFrame:
    """Read discovered files using the source's `format`, `schema` and `options`."""
    name = file_format(properties)
    try:
        return READERS.get(name, _make_spark_reader(name))(files, properties)
    except (Py4JJavaError, PySparkException) as error:
        if re.search(
            "DATA_SOURCE_NOT_FOUND|Failed to find (the )?data source", str(error)
        ):
            raise ConfigError(
                f"This session cannot read the format {name!r}."
            ) from error
        raise
