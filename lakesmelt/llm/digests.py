"""Compute SHA-256 digests of texts that may be split across multiple rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lakesmelt.llm.corpus import split_batches


def digest_parts(
    df: DataFrame, key: str, text_columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, with `text_columns` as hex digests and `count_columns` summed.

    Each key has either one row with a null `part`, or rows whose texts are concatenated in `part`
    order. Other columns come from the key's first row. Partial SHA-256 digests cannot be merged, so
    a key's parts are streamed through one task, which keeps only a few in memory at a time.
    """
    digests = {name: F.sha2(name, 256) for name in text_columns}
    unsplit_df = df.where(F.isnull("part")).drop("part").withColumns(digests)
    schema = unsplit_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches)
        )
        for _, parts in groupby(records, itemgetter(key)):
            result = next(parts)
            hashers = {
                name: hashlib.sha256(result[name].encode()) for name in text_columns
            }
            for part in parts:
                result |= {name: result[name] + part[name] for name in count_columns}
                for name, hasher in hashers.items():
                    hasher.update(part[name].encode())
            result |= {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist([result], arrow_schema)

    sorted_parts_df = (
        df.where(F.isnotnull("part")).repartition(key).sortWithinPartitions(key, "part")
    )
    return unsplit_df.union(sorted_parts_df.mapInArrow(digest_partition, schema))
