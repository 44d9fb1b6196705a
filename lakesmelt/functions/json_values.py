"""Strict JSON parsing.

Spark's JSON readers ignore trailing content after the first value, and silently coerce between
numbers and strings. These expressions detect both cases so malformed input can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StructField,
    StructType,
    VariantType,
)

from lakesmelt.functions.basics import all_of

# Patterns for JSON strings and numbers, and for line and block comments.
_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_COMMENT_PATTERN = r"//[^\r\n]*+|/\*.*?\*/"

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def strip_comments(text: Column) -> Column:
    """Replace each comment outside a string literal with a space."""
    return F.regexp_replace(text, f"(?s)({_STRING_PATTERN})|{_COMMENT_PATTERN}", "$1 ")


def quote_numbers(text: Column) -> Column:
    """Quote every number so that values such as `1.50` keep their original formatting."""
    next_number_pattern = (
        rf'(?s)\G((?:{_STRING_PATTERN}|[^"0-9-]++)*+)({_NUMBER_PATTERN})(?!\s*+:)'
    )
    return F.regexp_replace(text, next_number_pattern, '$1"$2"')


def parse_envelope(text: Column, body_type: DataType = VariantType()) -> Column:
    """Parse the text as the `body` of an envelope whose `end` marker confirms exactly one value.

    Store the result in its own column so the text is parsed only once.
    """
    envelope_json = F.concat(F.lit('{"body":'), text, F.lit('\n,"end":true}'))
    schema = (
        StructType()
        .add("body", body_type)
        .add("end", "boolean")
        .add("damage", "string")
    )
    # Text such as `1,"more":2` would inject fields into the envelope, but is invalid in an array.
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("\n]"))) == 1
    return F.from_json(F.when(is_single_value, envelope_json), schema, _STRICT_OPTIONS)


def extract_envelope_body(envelope: Column) -> Column:
    """Return the envelope body, or null unless the text was a single value of the expected type."""
    return F.when(envelope["end"] & F.isnull(envelope["damage"]), envelope["body"])


def to_variant_schema(schema: StructType) -> StructType:
    """Convert every field to VARIANT, so any JSON object can be parsed without type coercion."""
    return StructType([StructField(name, VariantType()) for name in schema.names])


def _cast_to_struct(value: Column, schema: StructType) -> Column:
    return value.try_cast(to_variant_schema(schema))


def _cast_to_array(value: Column) -> Column:
    return value.try_cast("array<variant>")


def _compatible_variant_types(data_type: DataType) -> list[str]:
    """Return the `schema_of_variant` type names that are compatible with a primitive type."""
    if isinstance(data_type, IntegralType):
        return ["BIGINT"]
    if isinstance(data_type, NumericType):
        return ["BIGINT", "DECIMAL", "DOUBLE"]
    return ["BOOLEAN" if isinstance(data_type, BooleanType) else "STRING"]


def cast_record(record: Column, schema: StructType) -> Column:
    """Cast a record parsed with `to_variant_schema` to `schema`. Type mismatches become null."""
    values = (
        _cast_value(record[field.name], field.dataType).alias(field.name)
        for field in schema
    )
    return F.when(F.isnotnull(record), F.struct(*values))


def record_conforms(record: Column, schema: StructType) -> Column:
    """Check that `cast_record` is lossless: each field is missing, null or of the declared type."""
    fields_conform = all_of(
        _value_conforms(record[field.name], field.dataType) for field in schema
    )
    return F.isnotnull(record) & fields_conform


def _cast_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return cast_record(_cast_to_struct(value, data_type), data_type)
    if isinstance(data_type, ArrayType):
        return F.transform(
            _cast_to_array(value), lambda item: _cast_value(item, data_type.elementType)
        )
    if isinstance(data_type, MapType | VariantType):
        return value.try_cast(data_type)
    variant_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        variant_type.isin(_compatible_variant_types(data_type)),
        value.try_cast(data_type),
    )


def _value_conforms(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        conforms = record_conforms(_cast_to_struct(value, data_type), data_type)
    elif isinstance(data_type, ArrayType):
        items_conform = F.forall(
            _cast_to_array(value),
            lambda item: _value_conforms(item, data_type.elementType),
        )
        conforms = items_conform.eqNullSafe(True)
    else:
        conforms = F.isnotnull(_cast_value(value, data_type))
    return F.isnull(value) | F.is_variant_null(value) | conforms
