"""Detect documents that contain exact or fuzzy matches of benchmark items."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt.llm.arrays import TokenizedTexts
from lakesmelt.llm.cgk import build_index, find_best_match_end, find_hits
from lakesmelt.llm.corpus import (
    DOCUMENT_KEY,
    Columns,
    select_keyed_texts,
    map_batches,
    array_or_empty,
    materialize_stage,
    text_or_empty,
    join_findings,
    extract_words,
)
from lakesmelt.operators.columns import union_by_name
from lakesmelt.scratch import Counted, scratch_scope

# Shorter items must match exactly, since fuzzy matching would produce false positives.
_MIN_FUZZY_MATCH_WORDS = 10

_MATCH_FIELDS = ("edit_distance", "item_id", "item_words", "start", "end")
_MATCH_SCHEMA = ", ".join(f"{name} long" for name in (*DOCUMENT_KEY, *_MATCH_FIELDS))


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and recall settings for the contamination search.

    An item matches a passage if their word-level edit distance is at most `max_edit_rate` times the
    item's word count. Exact matches are always found, and matches at the maximum distance are found
    at `target_recall`. The benchmark is indexed in blocks of about `block_bytes`. Each block is
    sent to the executors and requires one scan of the documents.

    Item lines with at least `min_line_words` words are also matched individually, because a
    document may quote a question without its answers, or have lost lines during upstream cleaning.
    """

    max_edit_rate: float = 0.2
    target_recall: float = 0.95
    min_line_words: int = 13
    block_bytes: int = 16 * 1024**2

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_rate < 1 and 0 < self.target_recall <= 1):
            raise ValueError(
                "The edit rate and the recall must be shares between 0 and 1."
            )


class ItemMatcher:
    """Matches texts against a block of items, verifying candidates by exact edit distance."""

    def __init__(self, items: pa.Table, config: SearchConfig) -> None:
        self._ids = items["item_id"].combine_chunks()
        self._symbols, self._offsets = _symbols(items["text"].combine_chunks())
        self._sizes = np.diff(self._offsets)
        max_edits = np.floor(np.round(config.max_edit_rate * self._sizes, 9)).astype(
            np.int64
        )
        self._max_edits = max_edits * (self._sizes >= _MIN_FUZZY_MATCH_WORDS)
        symbols_uint32 = self._symbols.astype(np.uint32)
        self._index = build_index(
            symbols_uint32, self._offsets, self._max_edits, config.target_recall
        )

    def match_items(self, batch: pa.RecordBatch) -> Columns:
        symbols, offsets = _symbols(batch["text"])
        positions, items, item_positions = find_hits(
            self._index, symbols.astype(np.uint32)
        ).T
        rows = np.searchsorted(offsets, positions, "right") - 1
        candidates = np.stack(
            [rows, items, positions - item_positions - offsets[rows]], 1
        )
        best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, item, start in np.unique(candidates, axis=0).tolist():
            max_distance = (
                best_matches[row, item][0] - 1
                if (row, item) in best_matches
                else self._max_edits[item]
            )
            doc_symbols = symbols[offsets[row] : offsets[row + 1]]
            if max_distance >= 0 and (
                match := self._verify(item, doc_symbols, start, max_distance)
            ):
                best_matches[row, item] = match
        matches = np.array(
            [(*key, *match) for key, match in best_matches.items()], np.int64
        )
        rows, items, distances, starts, ends = matches.reshape(-1, 5).T
        return {
            **{key: batch[key].take(rows) for key in DOCUMENT_KEY},
            "edit_distance": distances,
            "item_id": self._ids.take(items),
            "item_words": self._sizes[items],
            "start": starts,
            "end": ends,
        }

    def _verify(
        self,
        item: int,
        doc_symbols: np.ndarray,
        candidate_start: int,
        max_distance: int,
    ) -> tuple[int, int, int] | None:
        """Return the best nearby match as (distance, start, end), or None above `max_distance`."""
        item_symbols = self._symbols[
            self._offsets[item] : self._offsets[item + 1]
        ].tolist()
        window_start = max(candidate_start - self._max_edits[item], 0)
        window = doc_symbols[
            window_start : candidate_start + len(item_symbols) + self._max_edits[item]
        ].tolist()
        distance, end = find_best_match_end(item_symbols, window)
        if distance > max_distance:
            return None
        _, length = find_best_match_end(item_symbols[::-1], window[:end][::-1])
        return distance, window_start + end - length, window_start + end


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.of(texts).folded()
    return words.hashes(), words.offsets


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add a `contaminated` flag and `benchmark_matches`, sorted by ascending edit distance.

    `benchmark_df` has an integer `item_id` and a `text` column. Matching ignores case and
    punctuation. Each match contains the `item_id`, the word count `item_words` of the full item
    (or, failing that, its longest matching line), the exact `edit_distance`, and the passage's
    `start` and `end` as offsets in normalized words. Only matches are shuffled.

    Texts and items that are null or have no words never match, and text length is not limited.
    Ties between passages go to the first one found. Duplicate rows are preserved, items are
    deduplicated, and ids may be null. Empty input gives empty output, and an empty benchmark gives
    no matches.
    """
    return join_findings(
        docs_df, _find_matches(docs_df, benchmark_df, config)
    ).withColumns(
        {
            "contaminated": F.isnotnull("benchmark_matches"),
            "benchmark_matches": array_or_empty("benchmark_matches"),
        }
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all input columns."""
    return join_findings(
        docs_df, _find_matches(docs_df, benchmark_df, config), how="anti"
    )


def _find_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig
) -> Counted:
    texts_df = select_keyed_texts(docs_df)
    sort_key = F.struct(-F.col("item_words"), "edit_distance", "start", "end")
    best_match = F.min_by(F.struct(*_MATCH_FIELDS), sort_key).alias("match")
    matches = F.sort_array(F.collect_list("match")).alias("benchmark_matches")
    with scratch_scope():
        block_match_dfs = [
            materialize_stage(
                map_batches(
                    texts_df, ItemMatcher(items, config).match_items, _MATCH_SCHEMA
                )
            ).rows
            for items in _iter_benchmark_blocks(benchmark_df, config)
        ]
        item_matches_df = (
            union_by_name(*block_match_dfs)
            .groupBy(*DOCUMENT_KEY, "item_id")
            .agg(best_match)
        )
        return materialize_stage(
            item_matches_df.groupBy(*DOCUMENT_KEY).agg(matches), lasting=True
        )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, config: SearchConfig
) -> Iterator[pa.Table]:
    lines = F.split(text_or_empty(), "\n")
    long_lines = F.filter(
        lines, lambda line: F.size(extract_words(line)) >= config.min_line_words
    )
    exploded_text = F.explode(F.array_append(long_lines, text_or_empty())).alias("text")
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), exploded_text
    ).distinct()
    total_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    block_count = math.ceil(total_bytes / config.block_bytes)
    for block_id in range(block_count):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(block_count)) == block_id
        )
        yield block_df.toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
