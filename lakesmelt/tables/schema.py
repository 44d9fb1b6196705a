"""Schema evolution for writes that add new columns or omit existing ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakesmelt.functions.basics import any_of, quoted_col

# Part of the error message a task raises when a cast would be lossy.
TYPE_MISMATCH_MESSAGE = "does not fit the stored type"


def merge_schemas(existing: DataType | None, incoming: DataType) -> DataType:
    """Recursively merge two types, appending new incoming fields after the existing ones.

    Names match case-insensitively. Existing fields keep their type, and all fields are nullable.
    """
    if isinstance(incoming, StructType) and isinstance(existing, StructType | None):
        fields = {
            field.name.lower(): (field.name, field.dataType) for field in existing or []
        }
        for field in incoming:
            name, existing_type = fields.get(field.name.lower(), (field.name, None))
            fields[name.lower()] = (name, merge_schemas(existing_type, field.dataType))
        merged = StructType()
        for name, data_type in fields.values():
            merged.add(name, data_type)
        return merged
    if isinstance(incoming, ArrayType) and isinstance(existing, ArrayType | None):
        return ArrayType(
            merge_schemas(existing and existing.elementType, incoming.elementType)
        )
    if isinstance(incoming, MapType) and isinstance(existing, MapType | None):
        value_type = merge_schemas(existing and existing.valueType, incoming.valueType)
        return MapType((existing or incoming).keyType, value_type)
    return existing or (StringType() if isinstance(incoming, NullType) else incoming)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align and cast the columns of `df` to a table's schema.

    Incompatible types are rejected, as in an INSERT. Unlike an INSERT, this also rejects values
    that would be rounded or truncated, such as 19.99 in an integer column.
    """
    if df.schema.simpleString() == schema.simpleString():
        return df
    target_types = {field.name.lower(): field.dataType for field in schema}
    for field in df.schema:
        column = quoted_col(field.name)
        target_type = target_types[field.name.lower()]
        if (
            is_lossy := _is_lossy_cast(column, field.dataType, target_type)
        ) is not None:
            message = f"A value of {field.name} {TYPE_MISMATCH_MESSAGE} {target_type.simpleString()}."
            validated_col = F.when(is_lossy, F.raise_error(message)).otherwise(column)
            df = df.withColumn(field.name, validated_col)
    return df.to(schema)


def _is_lossy_cast(column: Column, source: DataType, target: DataType) -> Column | None:
    """Build a predicate that detects lossy casts at any depth, or None if no check is needed."""
    if source.simpleString() == target.simpleString():
        return None
    if isinstance(source, StructType) and isinstance(target, StructType):
        target_types = {field.name.lower(): field.dataType for field in target}
        checks = (
            _is_lossy_cast(column[f.name], f.dataType, target_types[f.name.lower()])
            for f in source
        )
        return any_of(check for check in checks if check is not None)
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return _has_lossy_element_cast(column, source.elementType, target.elementType)
    if isinstance(source, MapType) and isinstance(target, MapType):
        has_lossy_key = _has_lossy_element_cast(
            F.map_keys(column), source.keyType, target.keyType
        )
        return has_lossy_key | _has_lossy_element_cast(
            F.map_values(column), source.valueType, target.valueType
        )
    is_numeric_cast = isinstance(source, NumericType) and isinstance(
        target, NumericType
    )
    truncates_time = (
        isinstance(source, TimestampType | TimestampNTZType) and target == DateType()
    )
    if is_numeric_cast or truncates_time:
        return ~column.try_cast(target).try_cast(source).eqNullSafe(column)
    return None


def _has_lossy_element_cast(
    array_col: Column, source: DataType, target: DataType
) -> Column:
    def is_lossy_element(element: Column) -> Column:
        is_lossy = _is_lossy_cast(element, source, target)
        return F.lit(False) if is_lossy is None else is_lossy

    return F.exists(array_col, is_lossy_element)


def is_schema_compatible(source: DataType, target: DataType) -> bool:
    """Check that every source field has the same type in `target`, the merged table schema."""
    if isinstance(source, StructType) and isinstance(target, StructType):
        target_types = {field.name.lower(): field.dataType for field in target}
        return all(
            is_schema_compatible(field.dataType, target_types[field.name.lower()])
            for field in source
        )
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return is_schema_compatible(source.elementType, target.elementType)
    if isinstance(source, MapType) and isinstance(target, MapType):
        return source.keyType == target.keyType and is_schema_compatible(
            source.valueType, target.valueType
        )
    return source == target
