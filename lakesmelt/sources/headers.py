"""Detect headers in delimited files from their first records."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions import names, paths
from lakesmelt.operators.skew import lookup
from lakesmelt.storage import Location


def get_python_codec(encoding: str) -> str:
    """Return the Python codec for an encoding. UTF-8 maps to `utf-8-sig` to strip any BOM."""
    return "utf-8-sig" if encoding.lower().replace("-", "") == "utf8" else encoding


def make_first_line_reader(
    root: Location, encoding: str = "UTF-8", comment_char: str | None = None
) -> Callable[[str], str | None]:
    """Return a function that reads only the first record of the file at a given path."""
    fs = root.fs
    prefix = root.prefix
    codec = get_python_codec(encoding)

    def read_first_line(path: str) -> str | None:
        with io.TextIOWrapper(
            fs.open_input_stream(prefix + path), codec, "replace"
        ) as lines:
            # Treat lines with no visible characters as blank, matching Spark's CSV reader.
            records = (
                line for line in lines if max(line) > " " and line[0] != comment_char
            )
            return next((record.rstrip("\n") for record in records), None)

    return read_first_line


def read_first_records(
    root: Location,
    files_df: DataFrame,
    encoding: str = "UTF-8",
    comment_char: str | None = None,
) -> DataFrame:
    """Return the first `record` per `file_path`, or null if the file is missing or has no records.

    The cost scales with the number of files, not their size.
    """
    read_first_line = make_first_line_reader(root, encoding, comment_char)

    def try_read_first_line(path: str) -> str | None:
        try:
            return read_first_line(path)
        except FileNotFoundError:
            return None

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [
                try_read_first_line(path) for path in batch["file_path"].to_pylist()
            ]
            yield batch.append_column(
                "record", pa.array(lines, batch["file_path"].type)
            )

    return files_df.select("file_path").mapInArrow(
        process_batches, "file_path string, record string"
    )


def is_first_split(extension: str) -> Column:
    """Match `file_path` to `*_1.<extension>`, ignoring case. An empty `extension` matches any."""
    if extension:
        return F.lower("file_path").endswith(f"_1.{extension.lstrip('.').lower()}")
    return paths.file_name("file_path").rlike(r"_1\..")


def detect_headers(
    files_df: DataFrame, extension: str, file_count: int | None = None
) -> DataFrame:
    """Add `has_header` and `folder_files`, given each `file_path` and its first-record `fields`.

    Detection runs per folder. The reference is the first record of the first-split file (`*_1`)
    whose name sorts first. If all its fields are valid column names, every first split has a
    header, as does any file starting with the same fields; otherwise no file does. Without a
    reference, a file has a header if its own first record contains only valid column names.
    """

    def is_valid_header(fields: Column) -> Column:
        return ~F.exists(fields, names.is_invalid_name)

    fields = F.col("fields")
    reference_fields = F.col("_model")
    is_first = is_first_split(extension)
    with_folder_df = files_df.withColumn("_folder", paths.parent_folder("file_path"))
    candidate_path = F.when(is_first & fields.isNotNull(), F.col("file_path"))
    folders_df = with_folder_df.groupBy("_folder").agg(
        F.count("*").alias("folder_files"),
        F.min_by(fields, candidate_path).alias("_model"),
    )
    has_header = (
        F.when(fields.isNull(), False)
        .when(reference_fields.isNull(), is_valid_header(fields))
        .otherwise(
            is_valid_header(reference_fields)
            & (is_first | (fields == reference_fields))
        )
    )
    joined_df = lookup(
        with_folder_df, folders_df, ["_folder"], "inner", max_key_rows=file_count
    )
    return joined_df.withColumn("has_header", has_header).drop("_folder", "_model")


def extract_header_names(files_df: DataFrame) -> DataFrame:
    """Return one row per file and header field, with its raw name, `is_invalid` and clean name."""
    return (
        files_df.withColumn("cleaned", names.cleaned_name_array(F.col("fields")))
        .select(
            "file_path",
            F.posexplode(F.arrays_zip("fields", "cleaned")).alias("at", "name"),
        )
        .select(
            "file_path",
            (F.col("at") + 1).alias("column_no"),
            F.col("name.fields").alias("raw_name"),
            names.is_invalid_name(F.col("name.fields")).alias("is_invalid"),
            F.col("name.cleaned").alias("clean_name"),
        )
    )
