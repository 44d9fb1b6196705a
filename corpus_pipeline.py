"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the output of the previous one. All but the last preserve the input columns.
Handling of null, empty and duplicate rows is defined by each stage's underlying operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.llm.corpus import materialize_stage, text_or_empty
from lakesmelt.llm.decontamination import drop_contaminated
from lakesmelt.llm.line_dedup import drop_common_lines
from lakesmelt.llm.near_dedup import drop_near_duplicates
from lakesmelt.llm.pieces import decode_pieces, encode_pieces
from lakesmelt.llm.quality_rules import drop_low_quality
from lakesmelt.llm.tables import (
    load_default_piece_model,
    read_table,
    tune_for_long_texts,
)
from lakesmelt.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop quality outliers for each language and source, along with null and empty texts."""
    tune_for_long_texts(spark)
    return drop_low_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate common lines, keeping each in one document only, and recompute `n_chars`.

    No rows are dropped, even if all of their lines are removed. Null text stays null.
    """
    tune_for_long_texts(spark)
    cleaned_df = drop_common_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Null and empty texts form one cluster."""
    tune_for_long_texts(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `token_offsets`, `n_tokens` and a `round_trips` flag for lossless decoding.

    No rows are dropped. Null or empty text produces no tokens.
    """
    tune_for_long_texts(spark)
    model = load_default_piece_model()
    decoded_df = decode_pieces(encode_pieces(docs, model), model, into="round_trips")
    return decoded_df.withColumns(
        {
            "round_trips": F.col("round_trips") == text_or_empty(),
            "n_tokens": F.size("token_ids").cast("long"),
        }
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is checkpointed as Parquet under `spark.checkpoint.dir`, so losing an
    executor reruns only that executor's tasks. Intermediate outputs are deleted at the end.
    """
    docs = read_table(spark, sf_dir, "documents")
    with scratch_scope():
        for position, (_, stage) in enumerate(STAGES, 1):
            docs = materialize_stage(
                stage(spark, docs, sf_dir), lasting=position == len(STAGES)
            ).rows
    return docs
