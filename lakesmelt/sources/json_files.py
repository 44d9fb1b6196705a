"""Readers for JSON Lines and JSON documents. Malformed input yields corrupt records, not errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lakesmelt.functions import json_values
from lakesmelt.settings import Settings, is_on
from lakesmelt.sources.discovery import FileSet
from lakesmelt.sources.properties import get_declared_schema, get_reader_options


def read_json(files: FileSet, properties: Settings) -> DataFrame:
    """Read JSON files with the declared `schema`, or let Spark infer one in an extra pass.

    Options follow Spark's JSON reader: `multiLine` for one document per file, `allowComments`,
    `primitivesAsString`, and `columnNameOfCorruptRecord` for the column that stores malformed text.
    """
    schema = get_declared_schema(properties)
    if schema is None:
        return files.scan("json", properties.get("options"))
    text_df = files.scan("text", {"wholetext": is_multiline(properties)})
    return parse_json_text(text_df, schema, properties)


def is_multiline(properties: Settings) -> bool:
    return is_on(get_reader_options(properties).get("multiline"))


def parse_json_text(
    text_df: DataFrame, schema: StructType, properties: Settings
) -> DataFrame:
    """Parse `value` into the schema's columns and a corrupt record column, keeping `file_path`."""
    options = get_reader_options(properties)
    text = F.col("value")
    if is_multiline(properties):
        text = F.ltrim(text, F.lit("\N{BOM}"))
    if is_on(options.get("allowcomments")):
        text = json_values.strip_comments(text)
    if is_on(options.get("primitivesasstring")):
        text = json_values.quote_numbers(text)
    parse = _parse_documents if is_multiline(properties) else _parse_lines
    parsed_df = parse(text_df.withColumn("json", text), schema)
    corrupt_text = F.when(F.isnull("record"), F.col("value"))
    corrupt_column = options.get("columnnameofcorruptrecord", "_corrupt_record")
    return parsed_df.select("record.*", corrupt_text.alias(corrupt_column), "file_path")


def _parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-blank line into `record`, null unless it is one object matching the schema."""
    body = F.col("body")
    body_type = json_values.to_variant_schema(schema)
    is_valid = json_values.record_conforms(body, schema)
    return (
        lines.filter("trim(json) <> ''")
        .withColumn("envelope", json_values.parse_envelope(F.col("json"), body_type))
        .withColumn("body", json_values.extract_envelope_body(F.col("envelope")))
        .withColumn("record", F.when(is_valid, json_values.cast_record(body, schema)))
    )


def _parse_documents(documents: DataFrame, schema: StructType) -> DataFrame:
    """Parse each file into one `record` per JSON object.

    A file that is neither an object nor an array of objects yields a single null record.
    """
    text = F.col("json")
    items = json_values.extract_envelope_body(F.col("envelope"))
    is_array = text.startswith("[")
    array_text = F.when(is_array, text).otherwise(
        F.concat(F.lit("["), text, F.lit("]"))
    )
    is_valid = F.forall(items, F.isnotnull) & (is_array | (F.array_size(items) <= 1))
    return (
        documents.withColumn("json", F.trim(text, F.lit(" \t\r\n")))
        .withColumn(
            "envelope", json_values.parse_envelope(array_text, ArrayType(schema))
        )
        .withColumn("records", F.when(is_valid, items))
        # Clear the raw text of valid files so that explode does not copy it to every row.
        .withColumn("value", F.when(F.isnull("records"), F.col("value")))
        .withColumn("record", F.explode(F.coalesce("records", F.array(F.lit(None)))))
    )
