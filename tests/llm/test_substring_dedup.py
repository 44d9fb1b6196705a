import random
import re

import pytest

from lakesmelt.llm import corpus, queries
from lakesmelt.llm.substring_dedup import dedup_substrings
from lakesmelt.scratch import materialized
from lakesmelt.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_by_id,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows_equal, frame, sample_dir


def brute_force_dedup(rows, width):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(text) if doc_id is not None else []:
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        doc_ngrams = get_ngrams(text) if doc_id is not None else []
        starts = [
            start
            for start, ngram in enumerate(doc_ngrams)
            if min_doc_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(width)
        }
        yield doc_id, [
            word for i, word in enumerate(split_words(text)) if i not in removed_indices
        ], len(removed_indices)


@pytest.fixture
def phase_plans(monkeypatch):
    """Capture the final physical plan of each materialized phase."""
    plans = []

    def record_plan_and_materialize(df, lasting):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        plans.append(plan.partition("== Initial Plan ==")[0])
        return materialized(df, lasting)

    monkeypatch.setattr(corpus, "materialized", record_plan_and_materialize)
    return plans


def test_repeated_passages_matches_reference_sql(spark):
    sample_path = sample_dir("sf0.001")
    result_df = queries.repeated_passages(spark, sample_path)
    assert_matches_sql(result_df, sample_path, queries.REPEATED_PASSAGES_SQL)


@pytest.mark.parametrize(
    ("width", "alphabet"), [(2, "abcdefghijklmnop"), (5, "abc"), (13, "ab")]
)
def test_dedup_matches_brute_force_on_heavily_overlapping_texts(
    spark, large_cluster, width, alphabet
):
    rng = random.Random(width)
    texts = [" ".join(rng.choices(alphabet, k=rng.randint(0, 120))) for _ in range(60)]
    texts += [
        "a " * 40,
        "a " * 15,
        "a b " * 30,
        "b a " * 9,
        *EDGE_CASE_TEXTS,
        *texts[:5],
    ]
    rows = [(rng.choice([None, *range(-5, 60)]), text) for text in texts]
    rows += rows[:3]
    result_df = dedup_substrings(
        frame(spark, "doc_id long, text string", *rows).repartition(3), width
    )
    assert_rows_equal(
        result_df.select("doc_id", "kept_words", "n_removed"),
        brute_force_dedup(rows, width),
    )


def test_long_repeated_passage_yields_single_span_with_source_location(spark):
    passage = generate_text(0, 400)
    texts = [
        f"{generate_text(1, 30)} {passage} {generate_text(2, 30)}",
        f"{generate_text(3, 7)}\n{passage} {generate_text(4, 20)}",
    ]
    first_doc_spans, second_doc_spans = collect_ordered_by_id(
        dedup_substrings(documents(spark, texts)), "repeated_spans"
    )
    assert first_doc_spans == []
    assert [span.asDict() for span in second_doc_spans] == [
        {"start": 7, "end": 407, "source_doc_id": 0, "source_start": 30}
    ]


def test_spans_merge_only_when_contiguous_in_same_source(spark):
    head, middle, tail = (generate_text(seed, 30) for seed in range(3))
    texts = [f"{head} {middle}", f"{middle} {tail}", f"{head} {middle} {tail}"]
    spans = collect_ordered_by_id(
        dedup_substrings(documents(spark, texts)), "repeated_spans"
    )[2]
    assert spans == [(0, 60, 0, 0), (48, 90, 1, 18)]


@pytest.mark.parametrize(
    ("task_size", "join"), [("64m", "ShuffledHashJoin"), ("16b", "SortMergeJoin")]
)
def test_uses_sort_merge_join_only_when_keys_exceed_partition_size(
    spark, phase_plans, task_size, join
):
    passage = generate_text(0, 60)
    rows = [
        (doc_id, f"{generate_text(doc_id, 20)} {passage}") for doc_id in range(1, 9)
    ]
    rows += [(None, passage), (3, passage), *rows[:3], *enumerate(EDGE_CASE_TEXTS)]
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_size,
    }
    with session_settings(spark, settings):
        conf_before = spark.conf.getAll
        result_df = dedup_substrings(frame(spark, "doc_id long, text string", *rows))
        assert spark.conf.getAll == conf_before
    assert_rows_equal(
        result_df.select("doc_id", "kept_words", "n_removed"),
        brute_force_dedup(rows, 13),
    )
    plans = "".join(phase_plans)
    assert set(re.findall("ShuffledHashJoin|SortMergeJoin", plans)) == {join}
    assert not re.search(
        r"Exchange hashpartitioning\(stretch.*\n.*partial_collect_list", plans
    )
