import random
from collections import Counter

from pyspark.sql import functions as F

from lakesmelt.llm import queries
from lakesmelt.llm.quality_rules import assess_quality, drop_low_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    generate_words,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, frame, sample_dir, read_table_rows

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_grouped_documents(spark, rows):
    rows_with_ids = ((doc_id, *row) for doc_id, row in enumerate(rows))
    return frame(
        spark, "doc_id long, text string, lang string, source string", *rows_with_ids
    )


def compute_expected_measures(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def generate_table_text(seed):
    return " | ".join(generate_words(seed, 80))


def test_measures_match_brute_force(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "c\n", "#\n\n"], k=size)) for size in range(80)
    ]
    text_at_threshold = f"a b c d e {generate_text(1, 40)} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        text_at_threshold,
        "a " * 6,
        "x\n x\nx\r\n \n \nx",
    ]
    result = assess_quality(
        make_grouped_documents(spark, [(text, None, None) for text in texts])
    )
    expected = [
        (doc_id, *compute_expected_measures(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(result.select("doc_id", *MEASURES), expected)


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark, large_cluster):
    rows = [(generate_text(seed, 150), "en", "news") for seed in range(400)]
    rows += [(generate_table_text(seed), "xx", "tables") for seed in range(60)]
    groups = [("en", "news"), ("en", "blog"), ("xx", None), (None, None)]
    docs = make_grouped_documents(
        spark, rows + [(generate_table_text(99), *group) for group in groups]
    )
    keep_mask = collect_ordered_by_id(assess_quality(docs.repartition(5)), "kept")
    assert keep_mask == [True] * len(rows) + [False, False, True, False]
    assert_rows_equal(
        drop_low_quality(docs), [row for row in docs.collect() if keep_mask[row.doc_id]]
    )


def test_query_separates_high_and_low_quality_documents(spark):
    folder = sample_dir("sf0.01")
    result = queries.quality_verdicts(spark, folder)
    expected = [
        (row["doc_id"], *compute_expected_measures(row["text"]))
        for row in read_table_rows(folder, "documents")
    ]
    assert_rows_equal(result.select("doc_id", *MEASURES), expected)
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    joined_df = result.filter("NOT base_failed").join(labels_df, "doc_id")
    pass_rates = dict(
        joined_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
