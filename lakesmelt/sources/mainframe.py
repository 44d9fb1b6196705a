"""Reader for mainframe files of fixed-length EBCDIC records."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.errors import ConfigError
from lakesmelt.functions import ebcdic
from lakesmelt.settings import Settings, validate_choice, is_on, require_keys
from lakesmelt.sources.discovery import FileSet

_NUMBER_DECODERS = {
    "zoned": ebcdic.zoned,
    "packed": ebcdic.packed,
    "binary": ebcdic.binary_integer,
}

_DEFAULT_SLICE_BYTES = 4 * 1024**2


def read_ebcdic(files: FileSet, properties: Settings) -> DataFrame:
    """Decode records of `record_length` bytes using the configured `fields`.

    A field is `{name, start, length, kind}`, where `start` is 1-based and `kind` is `text`,
    `zoned`, `packed` or `binary`. Numeric fields accept `scale` and `signed: false`. Text uses the
    source's `code_page`, 037 by default. A trailing partial record is dropped.
    """
    require_keys(properties, "An EBCDIC source", "record_length", "fields")
    record_length = int(properties["record_length"])
    code_page = properties.get("code_page", "cp037")
    columns = [
        _decode_field(field, record_length, code_page) for field in properties["fields"]
    ]
    slice_bytes = int(properties.get("slice_bytes", _DEFAULT_SLICE_BYTES))
    return read_fixed_length_records(files, record_length, slice_bytes).select(
        *columns, "file_path"
    )


def _decode_field(field: Settings, record_length: int, code_page: str) -> Column:
    require_keys(field, "A record field", "name", "start", "length", "kind")
    start = int(field["start"])
    length = int(field["length"])
    kind = validate_choice(field["kind"], ["text", *_NUMBER_DECODERS], "field kind")
    if start < 1 or length < 1 or start + length - 1 > record_length:
        raise ConfigError(f"Field {field['name']} does not lie within the record.")
    if kind == "binary" and length > 8:
        raise ConfigError(f"Binary field {field['name']} is longer than eight bytes.")
    field_bytes = F.substring("record", start, length)
    if kind == "text":
        value = ebcdic.text(field_bytes, code_page)
    else:
        scale = int(field.get("scale", 0))
        signed = is_on(field.get("signed", True))
        value = _NUMBER_DECODERS[kind](field_bytes, length, scale, signed)
    return value.alias(field["name"])


def read_fixed_length_records(
    files: FileSet, record_length: int, slice_bytes: int
) -> DataFrame:
    """Read each complete record into a binary `record` column, along with its `file_path`.

    Files are split into slices at record boundaries and distributed across the cluster, so a
    large extract is read in parallel and each task buffers only one slice at a time.
    """
    fs, base = files.root.fs, files.root.prefix
    stride = max(slice_bytes // record_length, 1) * record_length

    def read_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_slice in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(base + file_slice["file_path"]) as file:
                file.seek(file_slice["offset"])
                data = file.read_buffer(
                    min(stride, file_slice["size_bytes"] - file_slice["offset"])
                )
            record_count = len(data) // record_length
            records = pa.Array.from_buffers(
                pa.binary(record_length), record_count, [None, data]
            )
            columns = [
                records.cast(pa.binary()),
                pa.repeat(file_slice["file_path"], record_count),
            ]
            yield pa.record_batch(columns, ["record", "file_path"])

    max_offset = F.col("size_bytes") - record_length
    offsets = F.explode(F.sequence(F.lit(0), max_offset, F.lit(stride))).alias("offset")
    slices_df = files.listing.filter(max_offset >= 0).select(
        "file_path", "size_bytes", offsets
    )
    repartitioned_df = files.spread(slices_df, reads_content=True)
    return repartitioned_df.mapInArrow(read_slices, "record binary, file_path string")
