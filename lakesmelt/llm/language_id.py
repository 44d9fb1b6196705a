"""Hierarchical language identification: predict the family, then the language within it.

Each stage is a vote of one-vs-one linear SVMs over hashed character n-grams. The SVM for two
related languages is trained on only those two, so it learns the features that distinguish them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesmelt.llm.arrays import code_points, to_list_array, map_characters
from lakesmelt.llm.corpus import map_texts, text_or_empty, expand_struct
from lakesmelt.session import create_local_df

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
}

_MAX_LANGUAGES = 300
_FEATURE_BITS, _MAX_GRAM = 12, 3
_NUM_FEATURES = 1 << _FEATURE_BITS

_SLACK_COST = 10.0
_MAX_EPOCHS = 30
_TOLERANCE = 1e-3

# Slope of the sigmoid that maps an SVM margin to a confidence; a margin of 1 gives 0.98.
_MARGIN_SLOPE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Linear classifier over `size` classes, with one row of weights per class pair."""

    size: int
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted class and a confidence based on its minimum margin."""
        pos_classes, neg_classes = np.triu_indices(self.size, 1)
        votes = np.zeros((self.size, len(features)))
        min_margins = np.full(votes.shape, np.inf)
        for pos, neg, margins in zip(
            pos_classes, neg_classes, self.weights @ features.T
        ):
            for label, margin in ((pos, margins), (neg, -margins)):
                votes[label] += margin > 0
                min_margins[label] = np.minimum(min_margins[label], margin)
        confidence = 0.5 + 0.5 * np.tanh(_MARGIN_SLOPE * min_margins / 2)
        predictions = np.argmax(votes + confidence / 2, axis=0)
        return predictions, confidence[predictions, np.arange(len(features))]


@dataclass(frozen=True)
class LanguageModel:
    families: Sequence[Sequence[str]]
    between_families: OneVsOneClassifier
    within_families: Sequence[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = _extract_features(texts)
            has_letter = features.any(axis=1)
            family, family_score = self.between_families.decide(features)
            for index, classifier in enumerate(self.within_families):
                rows = np.flatnonzero(has_letter & (family == index))
                predictions, confidence = classifier.decide(features[rows])
                languages[rows] = np.array(self.families[index], object)[predictions]
                scores[rows] = family_score[rows] * confidence
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)],
            ["language", "language_score"],
        )


def train_language_model(
    docs: DataFrame, families: Mapping[str, str] = FAMILIES, max_class_rows: int = 1_000
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows with a null language or no letters.

    Each SVM is fitted in its own task, on a sample of at most `max_class_rows` rows per class.
    Sampling is hash-based, so the model does not depend on partitioning.
    """
    labelled = docs.select("doc_id", "lang", text_or_empty().alias("text"))
    labelled = labelled.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    counts = dict(labelled.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect())
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(f"`lang` holds more than {_MAX_LANGUAGES} values.")
    groups = _group_by_family(sorted(counts), families)
    class_sets = [groups, *([[language] for language in group] for group in groups)]
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    weights = _fit_pairwise_svms(
        _sample_per_language(labelled, counts, max_class_rows),
        class_pairs,
        max_class_rows,
    )
    ends = np.cumsum([math.comb(len(classes), 2) for classes in class_sets])
    between, *within = map(
        OneVsOneClassifier, map(len, class_sets), np.split(weights, ends)
    )
    return LanguageModel(groups, between, within)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a document-level `language` and a `language_score` in [0, 1], without a shuffle.

    Null texts and texts with no letters get `und` with score 0, as do all texts if the model had
    no training data. Tied votes are broken by the larger minimum margin, then by class order.
    Predictions depend only on the text, so ids may be null and duplicate rows get identical
    results. There is no text length limit, and empty input produces empty output.
    """
    result_type = "language string, language_score double"
    return expand_struct(docs, map_texts(model.predict, result_type, text_or_empty()))


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, str]
) -> list[list[str]]:
    family_by_code = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    groups: dict[str, list[str]] = {}
    for language in languages:
        code = re.split("[-_]", language.lower())[0]
        groups.setdefault(family_by_code.get(code, code), []).append(language)
    return list(groups.values())


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return square roots of relative n-gram frequencies (unit L2 norm for texts with a letter)."""
    padding = " " * (_MAX_GRAM - 1)
    points = code_points(padding.join(["", *texts.to_pylist(), ""]))
    letters = map_characters(
        points, lambda char: ord(char.lower()[0]) if char.isalpha() else 0
    )
    lengths = pc.utf8_length(texts).to_numpy() + len(padding)
    offsets = np.repeat(np.arange(len(texts)) * _NUM_FEATURES, lengths)
    counts = np.zeros(len(texts) * _NUM_FEATURES, np.float32)
    hashes = np.zeros(len(offsets), np.uint32)
    for shift in range(_MAX_GRAM):
        hashes += letters[shift : shift + len(offsets)].view(np.uint32)
        hashes *= 0x9E3779B1
        counts += np.bincount(
            offsets + (hashes >> (32 - _FEATURE_BITS)), minlength=len(counts)
        )
    counts = counts.reshape(-1, _NUM_FEATURES)
    # N-grams without a letter hash to 0.
    counts[:, 0] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        np.arange(len(texts) + 1) * _NUM_FEATURES, _extract_features(texts).ravel()
    )


def _sample_per_language(
    labelled: DataFrame, counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Return features for up to `limit` ranked rows per language, sampling before the shuffle."""
    rates = [
        {"lang": language, "rate": 1.25 * limit / count}
        for language, count in counts.items()
    ]
    rates = create_local_df(labelled.sparkSession, rates, "lang string, rate double")
    hashed = labelled.withColumn("draw", F.xxhash64("doc_id", "text") / 2.0**64 + 0.5)
    sampled = hashed.join(F.broadcast(rates), "lang").filter("draw <= rate")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = sampled.withColumn("rank", rank).filter(F.col("rank") <= limit)
    features = map_texts(_feature_lists, "array<float>", F.col("text"))
    return ranked.select("lang", "rank", features.alias("features"))


def _fit_pairwise_svms(
    sample: DataFrame,
    class_pairs: Sequence[tuple[Sequence[str], Sequence[str]]],
    limit: int,
) -> np.ndarray:
    """Fit one SVM per (positive languages, negative languages) pair and return the weights."""
    assignments = [
        {
            "machine": svm_id,
            "lang": language,
            "sign": sign,
            "quota": max(limit // len(group), 1),
        }
        for svm_id, pair in enumerate(class_pairs)
        for sign, group in zip((1, -1), pair)
        for language in group
    ]
    assignments = create_local_df(
        sample.sparkSession,
        assignments,
        "machine int, lang string, sign int, quota int",
    )
    examples = sample.join(F.broadcast(assignments), "lang").filter("rank <= quota")
    fitted = examples.groupBy("machine").applyInArrow(
        _fit_svm, "machine int, weights array<float>"
    )
    weights = np.zeros((len(class_pairs), _NUM_FEATURES), np.float32)
    for batch in fitted.toArrow().to_batches():
        batch_weights = batch["weights"].flatten().to_numpy().reshape(-1, _NUM_FEATURES)
        weights[batch["machine"].to_numpy()] = batch_weights
    return weights


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    No intercept is fitted, as it would let class imbalance dominate predictions for short texts.
    """
    examples = examples.sort_by([("rank", "ascending"), ("lang", "ascending")])
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, _NUM_FEATURES)
    )
    labels = examples["sign"].to_pylist()
    ridge = 0.5 / _SLACK_COST
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_delta = 0.0
        for row in rng.permutation(len(labels)):
            gradient = (
                labels[row] * float(features[row] @ weights) - 1 + ridge * duals[row]
            )
            if delta := max(-gradient / (1 + ridge), -duals[row]):
                duals[row] += delta
                weights += delta * labels[row] * features[row]
                max_delta = max(max_delta, abs(delta))
        if max_delta < _TOLERANCE:
            break
    return pa.table({"machine": examples["machine"][:1], "weights": [weights]})
