"""Every document operator must handle nulls, duplicates, long texts, conflicting column
names and empty input.
"""

import pytest
from pyspark.sql import functions as F

from lakesmelt.llm.decontamination import find_contamination
from lakesmelt.llm.language_id import identify_language, train_language_model
from lakesmelt.llm.line_dedup import dedup_lines
from lakesmelt.llm.near_dedup import near_duplicate_classes
from lakesmelt.llm.pieces import encode_pieces
from lakesmelt.llm.quality_rules import assess_quality
from lakesmelt.llm.secret_scan import scan_secrets
from lakesmelt.llm.substring_dedup import dedup_substrings
from lakesmelt.llm.tables import load_default_piece_model
from lakesmelt.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, frame


def toxicity(docs):
    labels_df = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    return score_toxicity(docs, train_toxicity(docs, labels_df))


def contamination(docs):
    benchmark_df = frame(
        docs.sparkSession, "item_id long, text string", (1, generate_text(1, 30))
    )
    return find_contamination(docs, benchmark_df)


COLUMN_ADDING_OPERATORS = {
    "toxicity": toxicity,
    "kept_text": dedup_lines,
    "repeated_spans": dedup_substrings,
    "secrets": lambda docs: scan_secrets(docs, F.col("doc_id"), F.col("source")),
    "token_ids": lambda docs: encode_pieces(docs, load_default_piece_model()),
    "benchmark_matches": contamination,
    "language": lambda docs: identify_language(docs, train_language_model(docs)),
}
REPORTING_OPERATORS = {"class_size": near_duplicate_classes, "kept": assess_quality}
OPERATORS = COLUMN_ADDING_OPERATORS | REPORTING_OPERATORS


@pytest.mark.parametrize("output", OPERATORS)
def test_returns_one_result_per_edge_case_row(spark, output):
    docs = make_edge_case_documents(spark).withColumn(output, F.lit(None).cast("date"))
    result = OPERATORS[output](docs)
    passthrough_cols = (
        ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
        if output in COLUMN_ADDING_OPERATORS
        else ["doc_id"]
    )
    assert len(set(result.columns)) == len(result.columns)
    assert_rows_equal(
        result.select(*passthrough_cols, F.isnotnull(output)),
        docs.select(*passthrough_cols, F.lit(True)),
    )


@pytest.mark.parametrize("output", OPERATORS)
def test_empty_input_returns_empty_output(spark, output):
    result = OPERATORS[output](make_edge_case_documents(spark).limit(0))
    assert output in result.columns
    assert result.collect() == []
