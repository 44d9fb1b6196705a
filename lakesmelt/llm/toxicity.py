"""Toxicity scoring for deobfuscated text.

The classifier is a logistic regression over a learned lexicon of words and word prefixes. Its
weights are non-negative, so padding an insult with benign text cannot lower the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.llm.arrays import TokenizedTexts, to_list_array, offsets_to_row_indices
from lakesmelt.llm.corpus import (
    Columns,
    map_batches,
    map_texts,
    materialize_stage,
    text_or_empty,
    expand_struct,
)
from lakesmelt.llm.deobfuscation import Deobfuscator, train_deobfuscator
from lakesmelt.scratch import scratch_scope

_STEM_LENGTHS = (4, 5, 6, 7, 8)

# Thresholds for adding a term to the lexicon: its document frequency ratio between toxic and
# clean texts, and its G statistic (15 corresponds to a p-value of about 0.0001).
_MIN_LIFT = 3.0
_MIN_EVIDENCE = 15.0

_L1_PENALTY, _L2_PENALTY, _SWEEPS = 0.1, 0.01, 60


@dataclass(frozen=True)
class ToxicityModel:
    deobfuscator: Deobfuscator
    lexicon: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.StructArray:
        restored_texts = self.deobfuscator.restore(texts)
        row_ids, term_ids, values = _extract_features(restored_texts, self.lexicon)
        logits = self.bias + np.bincount(
            row_ids, self.weights[term_ids] * values, len(texts)
        )
        return pa.StructArray.from_arrays(
            [restored_texts, pa.array(_sigmoid(logits))], ["restored_text", "toxicity"]
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 30_000, max_terms: int = 1_000
) -> ToxicityModel:
    """Train the deobfuscator on all documents and the classifier on the labelled ones.

    `labels` has `doc_id` and `toxic` (0 or 1). At most `max_labels` labels are sampled by id hash,
    and the lexicon has at most `max_terms` entries. These limits bound the size of the feature
    matrix, the only one fitted on the driver.

    Null ids and labels are ignored. An id with conflicting labels is treated as toxic, and an id
    with multiple texts uses the lexicographic maximum. With no labels, every text scores just
    under 0.5.
    """
    deobfuscator = train_deobfuscator(docs)
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("toxic")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_labels
    )
    labelled_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    labelled_df = labelled_df.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    restored_text = map_texts(deobfuscator.restore, "string", F.col("text")).alias(
        "text"
    )
    with scratch_scope():
        train_df, doc_count = materialize_stage(
            labelled_df.select("doc_id", "toxic", restored_text)
        )
        lexicon = _select_terms(train_df, doc_count, max_terms)
        features = _build_feature_rows(train_df, lexicon).toArrow().sort_by("doc_id")
    return ToxicityModel(deobfuscator, lexicon, *_fit(features, len(lexicon)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `restored_text` and a `toxicity` score from 0 to 1, without a shuffle.

    The score depends only on the text, so ids may be null and duplicate rows get equal scores.
    Null or empty text scores the same as text with no toxic terms. There is no limit on text
    length. Empty input returns an empty DataFrame.
    """
    result_type = "restored_text string, toxicity double"
    return expand_struct(docs, map_texts(model.score, result_type, text_or_empty()))


def _expand_word_prefixes(words: pa.Array) -> list[pa.Array]:
    """Return the full words, terminated by a space, and their prefixes of each stem length."""
    full_words = pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    lengths = pc.utf8_length(words)
    prefixes = (
        pc.if_else(
            pc.greater_equal(lengths, size),
            pc.utf8_slice_codeunits(full_words, 0, size),
            None,
        )
        for size in _STEM_LENGTHS
    )
    return [full_words, *prefixes]


def _extract_features(
    texts: pa.Array, lexicon: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, term indices and log-scaled term frequencies, sorted by row."""
    tokens = TokenizedTexts.of(texts).folded()
    row_ids = offsets_to_row_indices(tokens.offsets)
    width = max(len(lexicon), 1)
    flat_indices = []
    for form in _expand_word_prefixes(tokens.vocabulary):
        term_ids = pc.index_in(form, lexicon).fill_null(-1).to_numpy()[tokens.codes]
        flat_indices.append(row_ids[term_ids >= 0] * width + term_ids[term_ids >= 0])
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return flat_indices // width, flat_indices % width, 1 + np.log(counts)


def _count_terms(batch: pa.RecordBatch) -> Columns:
    forms = _expand_word_prefixes(TokenizedTexts.of(batch["text"]).folded().vocabulary)
    lexicon = pa.concat_arrays(forms).drop_null().unique()
    row_ids, term_ids, _ = _extract_features(batch["text"], lexicon)
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_ids]
    return {
        "term": lexicon,
        "toxic": np.bincount(term_ids[is_toxic], minlength=len(lexicon)),
        "clean": np.bincount(term_ids[~is_toxic], minlength=len(lexicon)),
    }


def _select_terms(train_df: DataFrame, doc_count: int, max_terms: int) -> pa.Array:
    """Return the terms most associated with toxic text, by descending G statistic."""
    total_toxic = train_df.filter("toxic").count()
    total_clean = doc_count - total_toxic
    batch_counts = map_batches(
        train_df, _count_terms, "term string, toxic long, clean long"
    )
    term_counts = batch_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def g_component(observed: Column, class_size: int) -> Column:
        ratio = F.try_divide(observed * doc_count, (toxic + clean) * class_size)
        return F.when(observed > 0, 2 * observed * F.ln(ratio)).otherwise(0)

    g_statistic = g_component(toxic, total_toxic) + g_component(clean, total_clean)
    is_predictive = (toxic * total_clean >= _MIN_LIFT * clean * total_toxic) & (
        g_statistic >= _MIN_EVIDENCE
    )
    top_terms = (
        term_counts.filter(is_predictive)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return pa.array([row.term for row in top_terms.collect()], pa.string())


def _build_feature_rows(train_df: DataFrame, lexicon: pa.Array) -> DataFrame:
    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        row_ids, term_ids, values = _extract_features(batch["text"], lexicon)
        offsets = np.searchsorted(row_ids, np.arange(batch.num_rows + 1))
        return {
            "doc_id": batch["doc_id"],
            "toxic": batch["toxic"],
            "terms": to_list_array(offsets, term_ids),
            "values": to_list_array(offsets, values),
        }

    schema = "doc_id long, toxic boolean, terms array<int>, values array<float>"
    return map_batches(train_df, featurize_batch, schema)


def _fit(features: pa.Table, term_count: int) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression with non-negative weights by coordinate descent."""
    labels = features["toxic"].to_numpy().astype(float)
    row_ids = pc.list_parent_indices(features["terms"]).to_numpy()
    term_ids, values = (
        pc.list_flatten(features[name]).to_numpy() for name in ("terms", "values")
    )
    order = np.argsort(term_ids, kind="stable")
    indices_by_term = np.split(
        order, np.searchsorted(term_ids[order], np.arange(1, term_count))
    )[:term_count]

    def newton_step(
        logits: np.ndarray, targets: np.ndarray, inputs: np.ndarray, penalty: float
    ) -> float:
        probs = _sigmoid(logits)
        hessian = (probs * (1 - probs)) @ inputs**2 + _L2_PENALTY
        return float(np.clip(((targets - probs) @ inputs - penalty) / hessian, -1, 1))

    prior = float(np.log((labels.sum() + 0.9) / (len(labels) - labels.sum() + 1)))
    weights = np.zeros(term_count)
    bias = prior
    weighted_sums = np.zeros(len(labels))
    for _ in range(_SWEEPS):
        for term_id, indices in enumerate(indices_by_term):
            term_rows, inputs = row_ids[indices], values[indices]
            penalty = _L1_PENALTY + _L2_PENALTY * weights[term_id]
            delta = newton_step(
                bias + weighted_sums[term_rows], labels[term_rows], inputs, penalty
            )
            delta = max(delta, -weights[term_id])
            weights[term_id] += delta
            weighted_sums[term_rows] += delta * inputs
        bias += newton_step(
            bias + weighted_sums,
            labels,
            np.ones(len(labels)),
            _L2_PENALTY * (bias - prior),
        )
    return weights, bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
