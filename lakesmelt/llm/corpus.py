"""Shared helpers for running Python functions over text and joining results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakesmelt.functions.basics import quoted
from lakesmelt.llm.arrays import run_start_mask
from lakesmelt.operators.skew import build_join_condition, find_hot_keys, lookup
from lakesmelt.operators.tally import Tally
from lakesmelt.scratch import Counted, fits_broadcast, materialized
from lakesmelt.session import session_settings

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Findings are keyed by both id and text hash to distinguish different texts that share an id.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Approximate text size of each Python batch. A larger text starts a new batch.
_BATCH_BYTES = 2 * 1024**2
_BATCH_ROWS = 1024

_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Columns = Mapping[str, np.ndarray | pa.Array | list]


def text_or_empty() -> Column:
    """Return the `text` column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def select_keyed_texts(docs_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only the `DOCUMENT_KEY` columns, `text` and any `extra_columns`."""
    return docs_df.select(
        F.col("doc_id").cast("long"),
        text_hash(),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def evaluate_once(value: Column, build_expr: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row. Inside a lambda, Spark would recompute it for each element."""
    return F.transform(F.array(value), build_expr)[0]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches by text size and row count to keep intermediate arrays small."""
    for batch in batches:
        row_bytes = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (pa.string(), pa.large_string()):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        bucket_ids = (
            np.cumsum(row_bytes) // _BATCH_BYTES,
            np.arange(len(row_bytes)) // _BATCH_ROWS,
        )
        starts = np.flatnonzero(run_start_mask(*bucket_ids))
        for start, length in zip(starts, np.diff(starts, append=len(row_bytes))):
            yield batch.slice(start, length)


def map_texts(
    function: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply `function` as an Arrow UDF over small batches, producing one value per text."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            pa.record_batch({"text": texts}) for texts in arrays
        ):
            yield function(batch["text"])

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, result_type)(text)


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `function` to small Arrow batches, producing any number of rows per batch."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.RecordBatch.from_pydict(function(batch), arrow_schema)

    apply.__name__ = function.__name__
    return df.mapInArrow(apply, schema)


def materialize_stage(df: DataFrame, lasting: bool = False) -> Counted:
    """Write an intermediate result to shared storage and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _FREE_SHUFFLE_FILES):
        return materialized(df, lasting)


def join_key_counts(df: DataFrame, tally: DataFrame, key: str) -> DataFrame:
    """Materialize per-key aggregates and join them to `df`, salting hot keys by `occurrences`."""
    counters = Tally()
    tally = materialize_stage(counters.watch(tally, "most", F.max("occurrences"))).rows
    hot_keys = find_hot_keys(
        tally, [key], counters.totals()["most"], weight="occurrences"
    )
    return lookup(df, tally.drop("occurrences"), [key], "inner", hot=hot_keys)


def filter_groups(df: DataFrame, key: str, condition: Column) -> DataFrame:
    """Keep rows whose group meets an aggregate condition, without collecting groups in one task."""
    counts_df = df.groupBy(key).agg(
        condition.alias("wanted"), F.count("*").alias("occurrences")
    )
    return join_key_counts(df, counts_df.where("wanted").drop("wanted"), key)


def join_findings(
    docs_df: DataFrame,
    findings: Counted,
    keys: Sequence[str] = DOCUMENT_KEY,
    how: str = "left",
) -> DataFrame:
    """Join documents to materialized findings (one row per key) using null-safe equality.

    Findings are broadcast when small enough, to avoid shuffling document text. An anti join returns
    the documents with no findings.
    """
    added_columns = (
        []
        if how == "anti"
        else [name for name in findings.rows.columns if name not in keys]
    )
    join_keys = (text_hash() if key == "text_hash" else quoted(key) for key in keys)
    packed_df = docs_df.drop(*added_columns).select(
        F.struct("*").alias("document"), *join_keys
    )
    findings_df = (
        F.broadcast(findings.rows) if fits_broadcast(findings) else findings.rows
    )
    joined_df = packed_df.alias("l").join(
        findings_df.alias("r"), build_join_condition(keys, nulls_match=True), how
    )
    return joined_df.select("l.document.*", *(f"r.{name}" for name in added_columns))


def array_or_empty(name: str) -> Column:
    """Return an array column, replacing null with an empty array."""
    return F.coalesce(name, F.array())


def expand_struct(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, computing the struct once."""
    packed_df = df.select(F.struct("*").alias("row"), fields.alias("added"))
    added_columns = {name.lower() for name in packed_df.schema["added"].dataType.names}
    retained_columns = (
        f"row.{quoted(name)}"
        for name in df.columns
        if name.lower() not in added_columns
    )
    return packed_df.select(*retained_columns, "added.*")
