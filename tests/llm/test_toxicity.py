"""Tests for toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from lakesmelt.llm import deobfuscation, queries
from lakesmelt.llm.arrays import code_points
from lakesmelt.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_by_id,
    generate_text,
)
from tests.support import frame, sample_dir

TOXIC_WORDS = ["idiot", "loser", "stupid"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(seed, 8)} a good book, in 2024 you see." for seed in range(400)
    ]
    texts[:90] = [
        f"{TOXIC_WORDS[doc_id % 3]} {text}" for doc_id, text in enumerate(texts[:90])
    ]
    labels = [(doc_id, int(doc_id < 90)) for doc_id in range(400)] + [
        (None, 1),
        (95, None),
        (0, 0),
    ]
    return train_toxicity(
        documents(spark, texts + EDGE_CASE_TEXTS), frame(spark, LABEL_SCHEMA, *labels)
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("you 1d10t", "you idiot"),
        ("$TUP!D l0s3r", "stupid loser"),
        ("you i d i o t see", "you idiot see"),
        ("l.o.s.e.r s-t-u-p-1-d", "loser stupid"),
        ("stuuuuupid looooserrr", "stupid loser"),
        ("a goooood\n book, in 2024", "a good book, in 2024"),
        ("", ""),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(model, written, meant):
    assert (
        model.deobfuscator.restore(pa.array(["a b", written, "c"]))[1].as_py() == meant
    )


def test_viterbi_finds_minimum_cost_path(model):
    def compute_ngram_cost(text):
        total, history = 0.0, 0
        for symbol in map(deobfuscation._encode_character, text):
            total += model.deobfuscator.costs[history * 32 + symbol]
            history = (history * 32 + symbol) % 32**3 if symbol else 0
        return total

    for word in ["b00k", "s33!", "g.o0o-d", "1l1a|", "yyy0u5"]:
        points = code_points(word + " ")
        candidates, costs = deobfuscation._build_lattice(
            points, np.array([0, len(points)])
        )
        paths = []
        for arcs in itertools.product(
            *(np.flatnonzero(np.isfinite(arc_costs)) for arc_costs in costs)
        ):
            positions = np.arange(len(arcs))
            text = "".join(chr(point) for point in candidates[positions, arcs] if point)
            paths.append(
                (costs[positions, arcs].sum() + compute_ngram_cost(text), text.strip())
            )
        assert model.deobfuscator.restore(pa.array([word]))[0].as_py() == min(paths)[1]


def test_detects_obfuscated_insult_even_at_end_of_long_text(spark, model):
    benign_text = "you see a good book, " * 30_000
    toxic_texts = ["you 1d10t", "l o s e r", f"{benign_text} stuuuup1d"]
    docs_df = documents(spark, [*toxic_texts, benign_text, *EDGE_CASE_TEXTS])
    scores = collect_ordered_by_id(score_toxicity(docs_df, model), "toxicity")
    assert all(0.5 <= score <= 1 for score in scores[:3])
    assert all(0 <= score < 0.5 for score in scores[3:])


def test_model_trained_without_labels_predicts_non_toxic(spark):
    untrained_model = train_toxicity(documents(spark, []), frame(spark, LABEL_SCHEMA))
    assert (
        collect_ordered_by_id(
            score_toxicity(documents(spark, ["idiot"]), untrained_model), "toxicity"
        )[0]
        < 0.5
    )


def test_held_out_accuracy_exceeds_threshold(spark):
    sample_path = sample_dir("sf0.01")
    labels_df = spark.read.parquet(f"{sample_path}/labels.parquet")
    rows = (
        queries.toxicity_scores(spark, sample_path)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.toxic for row in rows]) > 0.95
