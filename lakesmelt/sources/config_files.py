"""Read CSV config files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.errors import ConfigError
from lakesmelt.functions.basics import quoted_col
from lakesmelt.storage import Location

_FIRST_DATA_ROW = 2


def read_config_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns as strings and add `row_no`, counting the header as row 1.

    Column matching ignores case, padding and byte-order marks. Raises `ConfigError` if the file or
    a column is missing.
    """
    file = Location.of(spark, path)
    if not file.is_file():
        raise ConfigError(f"Config file {path} does not exist.")
    df = spark.read.csv(file.literal_uri, header=True, escape='"', multiLine=True)
    column_map = {
        name.strip('\N{BOM}" \t').lower(): name for name in reversed(df.columns)
    }
    missing = [name for name in columns if name.lower() not in column_map]
    if missing:
        raise ConfigError(f"Config file {path} has no column {', '.join(missing)}.")

    # A multiline CSV file is read as a single partition, so the IDs are consecutive from 0.
    row_no = (F.monotonically_increasing_id() + _FIRST_DATA_ROW).alias("row_no")
    return df.select(
        row_no, *(quoted_col(column_map[name.lower()]).alias(name) for name in columns)
    )
