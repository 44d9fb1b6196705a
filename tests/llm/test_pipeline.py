import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, frame, sample_dir

# Expected output row count of each stage when run on the edge-case documents.
EDGE_CASE_ROWS_KEPT = {
    "quality_rules": 5,
    "line_dedup": 15,
    "near_dedup": 10,
    "decontamination": 15,
    "sentencepiece": 15,
}


def test_pipeline_applies_all_stages(spark, tmp_path):
    footer = "Subscribe to our newsletter today"
    benchmark_item = generate_text(500, 30)
    texts = [generate_text(seed, 200) for seed in range(60)]
    expected = dict(enumerate(texts))
    texts[1:4] = [f"{text}\n{footer}" for text in texts[1:4]]
    texts[10] = texts[10].replace(" ", "### ")
    texts[20] = f"{texts[19]} and more"
    texts[30] += f" {benchmark_item}"
    expected = {
        n: text
        for n, text in (expected | {3: texts[3]}).items()
        if n not in (10, 20, 30)
    }

    rows = ((doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts))
    docs = frame(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        *rows,
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = frame(spark, "item_id long, text string", (1, benchmark_item))
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows_equal(
        result.select(
            "doc_id", "text", "n_chars", "round_trips", F.col("n_tokens") > 200
        ),
        [(doc_id, text, len(text), True, True) for doc_id, text in expected.items()],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    docs = make_edge_case_documents(spark)
    folder = sample_dir("sf0.001")
    result = stage(spark, docs, folder)
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert name == "sentencepiece" or result.columns == docs.columns
    assert_rows_equal(
        result.select(*CONFLICTING_COLUMN_NAMES),
        [CONFLICTING_COLUMN_NAMES] * EDGE_CASE_ROWS_KEPT[name],
    )
    assert stage(spark, docs.limit(0), folder).collect() == []
