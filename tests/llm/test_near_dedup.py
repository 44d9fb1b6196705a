import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lakesmelt.llm import near_dedup, queries
from lakesmelt.llm.components import connected_components
from lakesmelt.llm.corpus import materialize_stage
from lakesmelt.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from lakesmelt.llm.probminhash import Shingles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_by_id,
    generate_words,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, frame, sample_dir, read_table_rows


def shingle_counts(text):
    words = split_words(text and text.lower())
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def probability_jaccard(x, y):
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        frequency
        / sum(count * max(u / a, v / b) for (u, v), count in weight_pairs.items())
        for (a, b), frequency in weight_pairs.items()
        if a and b
    )


def brute_force_classes(texts):
    counts, class_ids = list(map(shingle_counts, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        x, y = counts[i], counts[j]
        if not x.keys().isdisjoint(y) and probability_jaccard(x, y) >= 0.8 - 1e-9:
            min_id, max_id = sorted([class_ids[i], class_ids[j]])
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


def variants(seed, count, max_edits):
    rng = random.Random(seed)
    for _ in range(count):
        words = generate_words(seed, 150)
        for i in rng.sample(range(0, 150, 10), rng.randint(1, max_edits)):
            words[i] = rng.choice("xy")
        yield " ".join(words)


def test_similarity_upper_bound_and_estimate_agree_with_probability_jaccard():
    rng = random.Random(0)
    passages = [generate_text(seed, 12) for seed in range(5)]
    texts = [" ".join(rng.choices(passages, k=rng.randint(1, 25))) for _ in range(12)]
    shingles = Shingles.of(pa.array(texts), 5)
    signatures = shingles.signatures(2_048)
    bounds = shingles.similarity_bounds(6)
    for i, j in np.ndindex(6, 6):
        exact = probability_jaccard(
            shingle_counts(texts[i]), shingle_counts(texts[6 + j])
        )
        assert shingles.similarity(i, 6 + j) == pytest.approx(exact)
        assert bounds[i, j] >= exact - 1e-12
        assert np.mean(signatures[i] == signatures[6 + j]) == pytest.approx(
            exact, abs=0.05
        )


def test_near_threshold_groups_match_brute_force_with_small_tiles(
    spark, large_cluster, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_TILE_TEXTS", 16)
    shared_prefix_texts = [
        f"{generate_text(7, 90)} {generate_text(seed, 30)}" for seed in range(100, 130)
    ]
    texts = [
        *variants(1, 90, 4),
        *variants(2, 12, 3),
        *shared_prefix_texts,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [generate_text(3, 60), generate_text(3, 60).upper()] * 20
    classes_df = near_duplicate_classes(documents(spark, texts))
    expected = brute_force_classes(texts)
    assert collect_ordered_by_id(classes_df, "class_id") == expected
    assert collect_ordered_by_id(classes_df, "class_size") == [
        expected.count(class_id) for class_id in expected
    ]


def test_query_matches_brute_force(spark):
    folder = sample_dir("sf0.001")
    docs = sorted(read_table_rows(folder, "documents"), key=lambda doc: doc["doc_id"])
    expected = [
        docs[i]["doc_id"] for i in brute_force_classes([d["text"] for d in docs])
    ]
    assert (
        collect_ordered_by_id(queries.near_duplicates(spark, folder), "class_id")
        == expected
    )


def test_keeps_exactly_one_row_per_duplicate_class(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, f"{text_a} more"),
        (5, text_b),
        (None, text_c),
    ]
    deduped_df = drop_near_duplicates(
        frame(spark, "doc_id long, text string", *rows, (None, text_c))
    )
    assert_rows_equal(deduped_df, [(5, text_a), (5, text_b), (None, text_c)])


def test_each_long_chain_forms_one_connected_component(spark):
    edges = [(node, node + 1) for node in range(60) if node != 40]
    staged_edges = materialize_stage(frame(spark, "one long, other long", *edges))
    components = dict(
        connected_components(staged_edges, links_per_task=8).rows.collect()
    )
    assert [components[node] for node in range(61)] == [components[0]] * 41 + [
        components[60]
    ] * 20
    assert components[0] != components[60]
