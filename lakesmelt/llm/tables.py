"""Helpers for reading corpus tables and loading their tokenizer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakesmelt.llm.pieces import PieceModel, load_piece_model
from lakesmelt.session import apply_defaults

PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Spark's default batch sizes assume short values. Full documents need smaller batches.
_LONG_TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def tune_for_long_texts(spark: SparkSession) -> SparkSession:
    """Apply long-text defaults to any unset session settings. These do not affect results."""
    return apply_defaults(spark, _LONG_TEXT_SETTINGS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tune_for_long_texts(spark).read.parquet(f"{data_dir}/{name}.parquet")


def load_default_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the corpus tokenizer from `model_dir`, falling back to the `TOKENIZER_DIR` env var."""
    return load_piece_model(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
