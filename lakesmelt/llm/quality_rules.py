"""Quality rules with thresholds learned per language and source, without Python UDFs.

Each signal is summarized by a DDSketch (Masson, Rim and Lee, 2019): a histogram with geometrically
growing buckets. Sketches merge by adding counts, so merging across tasks, sources and languages is
exact and the thresholds do not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmelt.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    evaluate_once,
    materialize_stage,
    join_findings,
    extract_words,
)
from lakesmelt.operators.skew import HotKeys, lookup
from lakesmelt.scratch import scratch_scope

_GROUP_COLUMNS = ("lang", "source")

# Base rules that apply to every group.
_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20
_REPEAT_WINDOW = 5

# A sketch overestimates quantiles by at most 2%. Values below the minimum share one bucket.
_BUCKET_GROWTH = 1.02
_SKETCH_MIN_VALUE = 1e-4

# Ratios are noisy in texts with fewer words than this, so their thresholds are widened.
_MIN_STABLE_WORDS = 100


@dataclass(frozen=True)
class Signal:
    """A ratio of two metrics that is checked for outliers within the document's group.

    `min_spread` is a lower bound on the interquartile range. It applies, for example, in a group
    where nearly all documents have the value 0.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    has_lower_limit: bool = False

    def value(self) -> Column:
        return F.col(self.part) / F.greatest(self.whole, F.lit(1))


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, has_lower_limit=True),
    Signal("symbols", "n_symbols", "n_words", 0.02),
    Signal("capitals", "n_capitals", "word_chars", 0.03),
    Signal("non_letters", "n_non_letters", "word_chars", 0.04),
    Signal("duplicate_lines", "dup_line_chars", "word_chars", 0.06),
)


def assess_quality(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    tolerance: float = 4.0,
    min_group_documents: int = 50,
) -> DataFrame:
    """Return the key, group, metrics, `failed_signals` and `kept` flag for each input row.

    `base_failed` flags texts with fewer than 10 words, or with over 20% of their words in repeated
    5-grams. The remaining documents set the thresholds for their `lang` and `source`: `tolerance`
    interquartile ranges beyond the quartiles. Unlike a fixed percentile cutoff, this drops nothing
    from a clean group. Groups smaller than `min_group_documents` fall back to the merged sketch of
    their language, then to that of the corpus.

    Null or empty texts have no words and fail; there is no maximum text length. A null language or
    source is treated as a regular value. Duplicate rows are each counted and returned. Thresholds
    are inclusive. IDs do not affect the result, and other columns are ignored. Empty input yields
    empty output.
    """
    return _compute_quality_flags(
        docs, signals, tolerance, min_group_documents, lasting=True
    )


def drop_low_quality(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    tolerance: float = 4.0,
    min_group_documents: int = 50,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all their columns."""
    join_keys = [*DOCUMENT_KEY, *_GROUP_COLUMNS]
    with scratch_scope():
        flags = _compute_quality_flags(
            docs, signals, tolerance, min_group_documents, lasting=False
        )
        rejected = materialize_stage(
            flags.filter("NOT kept").select(*join_keys).distinct(), lasting=True
        )
    return join_findings(docs, rejected, join_keys, "anti")


def _compute_quality_flags(
    docs: DataFrame,
    signals: Sequence[Signal],
    tolerance: float,
    min_documents: int,
    lasting: bool,
) -> DataFrame:
    metrics, row_count = materialize_stage(_measures(docs), lasting)
    sketches = materialize_stage(
        _build_quantile_sketches(metrics.filter("NOT base_failed"), signals)
    ).rows
    quartiles, group_count = materialize_stage(
        _compute_group_quartiles(sketches, min_documents), lasting
    )
    df = lookup(
        metrics,
        quartiles,
        _GROUP_COLUMNS,
        nulls_match=True,
        max_key_rows=row_count,
        entry_count=group_count,
    )
    failures = (
        F.when(_is_outlier(signal, tolerance), signal.name) for signal in signals
    )
    df = df.withColumn("failed_signals", F.array_compact(F.array(*failures))).drop(
        "quartiles"
    )
    return df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_signals") == 0)
    )


def _measures(docs: DataFrame) -> DataFrame:
    text = F.col("text")
    parsed = select_keyed_texts(docs, *_GROUP_COLUMNS).withColumns(
        {
            "words": extract_words(text),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
            # Few characters pass this filter, which makes counting each character class cheap.
            "unusual": F.array_join(
                F.regexp_extract_all(text, F.lit(r"[^a-z\s]"), 0), ""
            ),
        }
    )
    distinct_lines = F.array_distinct("lines")
    counts = {
        "n_words": F.size("words"),
        "word_chars": _total_length("words"),
        "n_symbols": F.regexp_count("unusual", F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count("unusual", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("unusual", F.lit(r"[^\p{L}\p{M}]")),
        "n_dup_lines": F.size("lines") - F.size(distinct_lines),
        "dup_line_chars": _total_length("lines") - _total_length(distinct_lines),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    metric_columns = (count.cast("long").alias(name) for name, count in counts.items())
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > _MAX_REPEAT_PERCENT * n_words
    metrics = parsed.select(*DOCUMENT_KEY, *_GROUP_COLUMNS, *metric_columns)
    return metrics.withColumn("base_failed", (n_words < _MIN_WORDS) | is_repetitive)


def _total_length(texts: Column | str) -> Column:
    return F.length(F.array_join(texts, ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    A hash check rules out repeats in most texts. For the rest, sorting by hash finds the few
    candidate n-grams, and sorting those by their words eliminates hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_REPEAT_WINDOW)]

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def filter_sorted(ordered: Column) -> Column:
            def is_duplicate(entry: Column, index: Column) -> Column:
                return key(entry).isin(
                    *(key(F.get(ordered, index + offset)) for offset in (-1, 1))
                )

            return F.filter(ordered, is_duplicate)

        return evaluate_once(F.sort_array(entries), filter_sorted)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(_REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    def count_from_hashes(hashes: Column) -> Column:
        packed = F.transform(
            hashes, lambda ngram_hash, start: F.shiftleft(ngram_hash, 32) + start
        )
        candidates = find_duplicates(packed, lambda x: F.shiftright(x, 32))
        duplicates = find_duplicates(
            F.transform(candidates, unpack_ngram), lambda x: x["words"]
        )
        exact_count = evaluate_once(F.sort_array(duplicates["start"]), count_covered)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            exact_count
        )

    starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW)
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    return F.when(
        F.size(words) > _REPEAT_WINDOW, evaluate_once(hashes, count_from_hashes)
    ).otherwise(0)


def _build_quantile_sketches(
    metrics: DataFrame, signals: Sequence[Signal]
) -> DataFrame:
    def assign_bucket(signal: Signal) -> Column:
        value = F.greatest(signal.value(), F.lit(_SKETCH_MIN_VALUE))
        index = F.ceil(F.ln(value) / math.log(_BUCKET_GROWTH))
        return F.struct(F.lit(signal.name).alias("signal"), index.alias("bucket"))

    buckets = metrics.select(
        *_GROUP_COLUMNS, F.inline(F.array(*map(assign_bucket, signals)))
    )
    return buckets.groupBy(*_GROUP_COLUMNS, "signal", "bucket").count()


def _compute_quartiles(
    sketches: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Merge sketches by key and compute quartiles. Each window partition has only a few buckets."""
    merged = sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)

    def quantile(rank: float) -> Column:
        return F.pow(
            F.lit(_BUCKET_GROWTH),
            F.min(F.when(F.col("share") >= rank, F.col("bucket"))),
        )

    summary = F.struct(
        quantile(0.25).alias("low"),
        quantile(0.75).alias("high"),
        F.sum("count").alias("documents"),
    )
    return merged.withColumn("share", cdf).groupBy(*keys).agg(summary.alias(output_col))


def _compute_group_quartiles(sketches: DataFrame, min_documents: int) -> DataFrame:
    """Map signals to quartiles per group, using the most specific sketch with enough documents."""
    levels = _compute_quartiles(sketches, ["signal", *_GROUP_COLUMNS], "own")
    for name, keys in {"language": ["signal", "lang"], "corpus": ["signal"]}.items():
        fallback = _compute_quartiles(sketches, keys, name)
        levels = lookup(levels, fallback, keys, nulls_match=True, hot=HotKeys(keys))
    eligible = (
        F.when(F.col(name)["documents"] >= min_documents, F.col(name))
        for name in ("own", "language")
    )
    entries = F.collect_list(F.struct("signal", F.coalesce(*eligible, "corpus")))
    return levels.groupBy(*_GROUP_COLUMNS).agg(
        F.map_from_entries(entries).alias("quartiles")
    )


def _is_outlier(signal: Signal, tolerance: float) -> Column:
    stats = F.col("quartiles")[signal.name]
    noise = F.sqrt(
        F.greatest(F.try_divide(F.lit(_MIN_STABLE_WORDS), "n_words"), F.lit(1.0))
    )
    margin = (
        tolerance
        * noise
        * F.greatest(stats["high"] - stats["low"], F.lit(signal.min_spread))
    )
    is_high = signal.value() > stats["high"] + margin
    is_low = signal.value() < stats["low"] - margin
    return is_high | is_low if signal.has_lower_limit else is_high
