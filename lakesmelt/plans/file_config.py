"""The file config table, where each row (a feed) maps source files to a destination table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.functions import paths
from lakesmelt.functions.basics import all_of, typed_lit, all_not_null
from lakesmelt.operators.casts import apply_casts
from lakesmelt.operators.merge import Merge
from lakesmelt.operators.skew import MAX_BROADCAST_ENTRIES
from lakesmelt.run import utc_now
from lakesmelt.session import create_empty_df
from lakesmelt.sources.config_files import read_config_csv
from lakesmelt.tables import Lake

logger = logging.getLogger(__name__)

FEED_KEY = ("lob", "category", "subcategory", "file_pattern")
DESTINATION_COLUMNS = ("dest_catalog", "dest_schema", "dest_table")
FEED_SETTINGS = (
    "source_path",
    "file_format",
    "delimiter",
    "has_header",
    *DESTINATION_COLUMNS,
    "is_active",
)
_BOOLEAN_COLUMNS = ("has_header", "is_active")
_OPTIONAL_COLUMNS = ("delimiter", *_BOOLEAN_COLUMNS)

CONFIG_SCHEMA = """config_id string, lob string, category string, subcategory string,
    file_pattern string, source_path string, file_format string, delimiter string,
    has_header boolean, dest_catalog string, dest_schema string, dest_table string,
    is_active boolean, updated_ts timestamp_ntz"""


@dataclass(frozen=True)
class UpsertResult:
    """The merged config with a per-row `action` (`rows`) and incomplete uploads (`rejected`)."""

    rows: DataFrame
    rejected: DataFrame


def read_uploads(
    spark: SparkSession, path: str, variables: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a release's config CSV, substituting `variables` for `${name}` placeholders."""
    columns = FEED_KEY + FEED_SETTINGS
    df = read_config_csv(spark, path, columns)
    for name, value in (variables or {}).items():
        placeholder, replacement = F.lit("${" + name + "}"), F.lit(value)
        df = df.withColumns(
            {column: F.replace(column, placeholder, replacement) for column in columns}
        )
    bool_casts = [
        {"column": name, "to_type": "boolean", "mode": "strict"}
        for name in _BOOLEAN_COLUMNS
    ]
    return apply_casts(df, bool_casts)


def upsert_file_config(lake: Lake, uploads_df: DataFrame) -> UpsertResult:
    """Upsert uploaded rows into the config table, keeping the last row for duplicate keys.

    Existing rows keep their `config_id` and are never deleted.
    """
    table = lake.table(lake.system.file_config)
    now = typed_lit(utc_now())
    if not table.exists():
        table.append(create_empty_df(lake.spark, CONFIG_SCHEMA))
    existing_ids_df = table.read().select("config_id", F.lit(True).alias("was_stored"))

    is_complete = all_not_null(
        name for name in FEED_KEY + FEED_SETTINGS if name not in _OPTIONAL_COLUMNS
    )
    rejected_df = uploads_df.filter(~is_complete)
    count, first_row_no = rejected_df.select(F.count("*"), F.min("row_no")).first()
    if count:
        logger.warning(
            "Rejected %d incomplete config row(s), from row %d on.", count, first_row_no
        )

    update_values = {
        name: f"src.{name}" for name in (*FEED_KEY, *FEED_SETTINGS, "updated_ts")
    }
    insert_values = {"config_id": "uuid()", **update_values}
    table.merge(
        uploads_df.filter(is_complete).withColumn("updated_ts", now),
        Merge(
            FEED_KEY, update=update_values, insert=insert_values, latest_by=["row_no"]
        ),
    )
    action = (
        F.when(F.isnull("was_stored"), "inserted")
        .when(F.col("updated_ts") == now, "updated")
        .otherwise("kept")
    )
    merged_df = table.read().join(existing_ids_df, "config_id", "left")
    return UpsertResult(
        merged_df.withColumn("action", action).drop("was_stored"), rejected_df
    )


def filter_active_feeds(
    config_df: DataFrame, category: str = "", subcategory: str = ""
) -> DataFrame:
    """Return the active feeds in a category and subcategory. An empty filter matches all."""
    filters = {"category": category, "subcategory": subcategory}
    matches_filters = all_of(
        F.col(name) == value for name, value in filters.items() if value
    )
    return config_df.filter(F.col("is_active") & matches_filters)


def with_source_folder(feeds_df: DataFrame) -> DataFrame:
    """Add a `source` column with the root folder of each feed's files."""
    return feeds_df.withColumn("source", paths.parent_folder("source_path"))


def match_files_to_feeds(
    files_df: DataFrame, feeds_df: DataFrame, feed_count: int | None = None
) -> DataFrame:
    """Join each file to every feed whose source path and file name pattern it matches.

    The join key is the `source` folder the file was listed under or, if that column is absent,
    each of its few ancestor folders. This keeps it an equi-join, which scales even when the feeds
    are too large to broadcast.
    """
    if (feed_count or feeds_df.count()) <= MAX_BROADCAST_ENTRIES:
        feeds_df = F.broadcast(feeds_df)
    if "source" not in files_df.columns:
        files_df = files_df.withColumn(
            "source", F.explode(paths.ancestor_folders("file_path"))
        )
    matches_pattern = paths.matches_glob(paths.file_name("file_path"), "file_pattern")
    candidates_df = files_df.join(with_source_folder(feeds_df), "source").drop("source")
    return candidates_df.filter(
        F.startswith("file_path", "source_path") & matches_pattern
    )
