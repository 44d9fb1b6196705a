"""Read CSV files, including split extracts in which only some files have a header."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakesmelt.errors import ConfigError
from lakesmelt.functions import paths
from lakesmelt.functions.basics import quoted_col
from lakesmelt.functions.delimited import split_fields, split_records
from lakesmelt.functions.parsing import parse_datetime, well_formed
from lakesmelt.operators.inference import apply_inferred_types
from lakesmelt.operators.skew import MAX_BROADCAST_ENTRIES, lookup
from lakesmelt.scratch import checkpoint_and_count
from lakesmelt.settings import Settings, as_list, is_on
from lakesmelt.sources.discovery import FileSet
from lakesmelt.sources.headers import detect_headers, read_first_records, is_first_split
from lakesmelt.sources.layouts import MAX_HEADERS, ColumnLayout, count_files_by_header
from lakesmelt.sources.properties import (
    get_declared_schema,
    get_file_extension,
    get_reader_options,
)

logger = logging.getLogger(__name__)

HEADER_MODES = ("auto", "no_header", "all_header", "one_header")


@dataclass(frozen=True)
class Dialect:
    """Spark CSV options with lowercase keys. By default, quotes are escaped by doubling."""

    options: dict[str, str]

    @classmethod
    def of(cls, properties: Settings) -> Dialect:
        user_options = {
            key: str(value) for key, value in get_reader_options(properties).items()
        }
        quote = user_options.get("quote", '"')
        defaults = {
            "sep": user_options.pop("delimiter", ","),
            "encoding": user_options.pop("charset", "UTF-8"),
            "quote": quote,
            "escape": quote,
        }
        options = {**defaults, **user_options}
        return cls({**options, "sep": options["sep"].replace("\\t", "\t")})

    @classmethod
    def split_by(cls, delimiter: str | None) -> Dialect:
        return cls.of({"options": {"sep": delimiter or ","}})

    def is_on(self, option: str) -> bool:
        return is_on(self.options.get(option.lower()))

    def scan_options(self, header: bool) -> dict[str, str]:
        """Return the options for a scan that reads every field as a string."""
        return {**self.options, "header": str(header), "inferschema": "false"}

    def fields(self, record: Column) -> Column:
        return split_fields(record, *self._syntax)

    def records(self, text: Column) -> Column:
        return split_records(text, *self._syntax)

    @property
    def _syntax(self) -> tuple[str, str, str]:
        return (
            self.options["sep"],
            self.options["quote"] or "\0",
            self.options["escape"] or "\0",
        )


def read_delimited(files: FileSet, properties: Settings) -> DataFrame:
    """Read delimited files into a DataFrame with valid column names.

    A declared `schema` is applied by position; a value that cannot be cast becomes null without
    affecting other fields. Otherwise names come from each file's header, falling back to
    `columns`, and all values are strings unless `options.inferSchema` is enabled.

    `multi_split.header` specifies which files have a header; see `HEADER_MODES`. Split extracts
    include `file_name` as a data column, because the split is part of a record's identity.
    """
    dialect = Dialect.of(properties)
    split_mode = _resolve_header_mode(files, properties)
    header_mode = split_mode or (
        "all_header" if dialect.is_on("header") else "no_header"
    )
    extension = get_file_extension(properties)
    if header_mode == "one_header" and files.count > 1:
        if files.listing.filter(is_first_split(extension)).isEmpty():
            raise ConfigError(
                "Header mode one_header needs a file named *_1.<extension>."
            )

    headers_df = _read_file_headers(files, dialect, header_mode, extension)
    declared_schema = get_declared_schema(properties)
    fallback_names = as_list(properties.get("columns"))
    if declared_schema:
        layout = ColumnLayout(declared_schema.names)
    elif fallback_names and header_mode == "no_header":
        layout = ColumnLayout(fallback_names)
    else:
        layout = ColumnLayout.of(
            count_files_by_header(headers_df).head(MAX_HEADERS + 1), fallback_names
        )
    df = read_fields(files, headers_df, dialect, layout, header_mode, extension)
    if split_mode:
        df = df.withColumnRenamed("file_name", "source_file_name")
    if declared_schema:
        df = apply_declared_types(df, declared_schema, dialect)
    elif dialect.is_on("inferSchema"):
        df = apply_inferred_types(df, df.columns[:-1])
    return (
        df.withColumn("file_name", paths.file_name("file_path")) if split_mode else df
    )


def read_fields(
    files: FileSet,
    headers_df: DataFrame,
    dialect: Dialect,
    layout: ColumnLayout,
    header_mode: str,
    extension: str = "",
) -> DataFrame:
    """Read the layout's columns as strings and add `file_path`.

    `headers_df` holds each file's `file_path`, the `fields` of its first record, and `has_header`.
    """
    num_fields = max(map(len, layout.variants))
    positional_schema = build_string_schema(
        f"field_{index}" for index in range(num_fields)
    )

    def scan(header: bool) -> DataFrame:
        if dialect.is_on("multiLine"):
            return _scan_multiline(files, dialect, positional_schema, header)
        return files.scan("csv", dialect.scan_options(header), positional_schema)

    if header_mode == "one_header":
        has_header = is_first_split(extension)
        df = scan(True).filter(has_header).union(scan(False).filter(~has_header))
    elif header_mode == "auto":
        df = _combine_scans_by_header(scan(True), scan(False), headers_df)
    else:
        df = scan(header_mode == "all_header")
    if len(layout.variants) > 1:
        variants_df = headers_df.select(
            "file_path", layout.variant_of_file().alias("variant")
        )
        df = lookup(df, variants_df, ["file_path"], "inner", entry_count=files.count)
    columns = layout.columns(positional_schema.names, F.col("variant"))
    names = ("source_file_path" if name == "file_path" else name for name in columns)
    return df.select(*columns.values(), "file_path").toDF(*names, "file_path")


def build_string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def apply_declared_types(
    df: DataFrame, schema: StructType, dialect: Dialect
) -> DataFrame:
    """Cast string columns to their declared types, using the dialect's date and time formats."""
    formats = {
        DateType(): dialect.options.get("dateformat"),
        TimestampType(): dialect.options.get("timestampformat"),
        TimestampNTZType(): dialect.options.get("timestampformat"),
    }

    def cast_field(field: StructField) -> Column:
        if pattern := formats.get(field.dataType):
            return parse_datetime(quoted_col(field.name), pattern, field.dataType)
        return well_formed(quoted_col(field.name), field.dataType)

    non_string_fields = (
        field for field in schema if not isinstance(field.dataType, StringType)
    )
    return df.withColumns(
        {field.name: cast_field(field) for field in non_string_fields}
    )


def _resolve_header_mode(files: FileSet, properties: Settings) -> str | None:
    """Return the header mode for a split extract, or None for standalone files.

    Unless the config sets a mode or disables `multi_split`, files are treated as splits when any
    folder contains more than one.
    """
    split_config = {**(properties.get("discover") or {}), **properties}.get(
        "multi_split", True
    )
    if not is_on(split_config):
        return None
    configured_mode = (
        split_config.get("header") if isinstance(split_config, dict) else None
    )
    if not configured_mode:
        folder_counts_df = files.listing.groupBy(
            paths.parent_folder("file_path")
        ).count()
        return None if folder_counts_df.filter(F.col("count") > 1).isEmpty() else "auto"
    if configured_mode.strip().lower() in HEADER_MODES:
        return configured_mode.strip().lower()
    logger.warning(
        "Unknown header mode %r; detecting headers instead.", configured_mode
    )
    return "auto"


def _read_file_headers(
    files: FileSet, dialect: Dialect, header_mode: str, extension: str
) -> DataFrame:
    """Return each file's first `record`, its parsed `fields` and a `has_header` flag."""
    encoding = dialect.options["encoding"]
    comment_char = dialect.options.get("comment")
    records_df = read_first_records(
        files.root, files.spread(files.listing), encoding, comment_char
    )
    headers_df = records_df.withColumn("fields", dialect.fields(F.col("record")))
    if header_mode == "auto":
        headers_df, file_count = checkpoint_and_count(headers_df)
        return detect_headers(headers_df, extension, file_count)
    has_header = (
        is_first_split(extension)
        if header_mode == "one_header"
        else F.lit(header_mode == "all_header")
    )
    return headers_df.withColumn("has_header", has_header)


def _combine_scans_by_header(
    with_header_df: DataFrame, no_header_df: DataFrame, headers_df: DataFrame
) -> DataFrame:
    """Union the scans, taking each file's rows from the one that matches its `has_header` flag.

    If few files have a header, use an IN filter so each scan prunes the other's files. Otherwise
    fall back to semi and anti joins.
    """
    header_files_df = headers_df.filter("has_header").select("file_path")
    digest_rows = header_files_df.select(F.md5("file_path")).head(
        MAX_BROADCAST_ENTRIES + 1
    )
    if len(digest_rows) > MAX_BROADCAST_ENTRIES:
        matched_df = with_header_df.join(header_files_df, "file_path", "semi")
        return matched_df.union(no_header_df.join(header_files_df, "file_path", "anti"))
    digests = "', '".join(digest for (digest,) in digest_rows)
    has_header = F.expr(f"md5(file_path) IN ('{digests}')")
    return with_header_df.filter(has_header).union(no_header_df.filter(~has_header))


def _scan_multiline(
    files: FileSet, dialect: Dialect, positional_schema: StructType, header: bool
) -> DataFrame:
    """Read files with multiline quoted fields. Each file is loaded as one value by one task.

    Spark's built-in multiline reader rewrites line breaks inside quotes and misparses files with
    mixed line endings.
    """
    encoding = dialect.options["encoding"]
    null_values = ["", dialect.options.get("nullvalue", "")]
    is_utf8 = encoding.lower().replace("-", "") == "utf8"
    raw = F.col("value")
    text = F.make_valid_utf8(raw) if is_utf8 else F.decode(raw.cast("binary"), encoding)
    exploded_records = F.posexplode(dialect.records(text)).alias("number", "record")
    records_df = files.scan("text", {"wholetext": True}).select(
        "file_path", exploded_records
    )
    parsed_df = records_df.filter(F.col("number") >= int(header)).select(
        "file_path", dialect.fields(F.col("record")).alias("fields")
    )
    fields = (F.get("fields", index) for index in range(len(positional_schema)))
    values = (F.when(~field.isin(null_values), field) for field in fields)
    return parsed_df.select(*values, "file_path").toDF(
        *positional_schema.names, "file_path"
    )
