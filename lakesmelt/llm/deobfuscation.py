"""Restore words obfuscated by leetspeak, spacing or repeated letters.

Obfuscation is modeled as a noisy channel. Each input character is a lattice slot whose arcs keep
it, drop it or substitute a letter. Viterbi decoding finds the most likely path under the combined
channel model and character language model. Costs are negative log probabilities.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt.llm.arrays import (
    TokenizedTexts,
    code_points,
    join_words,
    map_characters,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
)
from lakesmelt.llm.corpus import split_batches, text_or_empty

# The language model's alphabet: the word boundary, a-z with accents removed, any digit, any
# other non-letter, and three classes for the letters of other scripts.
_BOUNDARY = 0
_DIGIT = 27
_MARK = 28
_OTHER_LETTERS = 29
_SYMBOLS = 32
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _SYMBOLS ** (_NGRAM_ORDER - 1)

# Minimum backoff weight, applied even to frequent contexts so that unseen words remain possible.
_MIN_BACK_OFF = 0.05

# Maps each leetspeak character to the letters it can represent.
_LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
_SEPARATORS = " *-._~"

_KEEP, _DROP, _FIRST_LOOKALIKE, _ARCS = 0, 1, 2, 4
_LOOKALIKE_COST = 3.0
_SEPARATOR_COST = 1.0
# Costs of dropping a repeat: the second of a pair, the second of a longer run, and any later one.
_DOUBLED_COST = 6.0
_STRETCHED_COST = 2.0
_SURPLUS_COST = 0.1

# Minimum run of single-character tokens to treat as a possible spaced-out word.
_MIN_SPACED_RUN = 3

# Longer words are decoded in chunks of this size, which bounds the Viterbi steps per batch.
_MAX_LATTICE_SLOTS = 128


def _encode_character(character: str) -> int:
    if character == " ":
        return _BOUNDARY
    base = unicodedata.normalize("NFKD", character).lower()[0]
    if "a" <= base <= "z":
        return ord(base) - ord("a") + 1
    if character.isalpha():
        return _OTHER_LETTERS + ord(base) % (_SYMBOLS - _OTHER_LETTERS)
    return _DIGIT if character.isdigit() else _MARK


@dataclass(frozen=True)
class Deobfuscator:
    """Noisy-channel decoder that stores the cost of each (context, symbol) pair in a flat array."""

    costs: np.ndarray

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely original texts, lowercased and with whitespace collapsed."""
        segments = _merge_single_character_runs(TokenizedTexts.of(texts))
        return join_words(
            segments.offsets, self._decode(segments.vocabulary).take(segments.codes)
        )

    def _decode(self, segments: pa.Array) -> pa.Array:
        segments = pc.utf8_lower(segments)
        char_codes = code_points(
            " ".join([*segments.to_numpy(zero_copy_only=False), ""])
        )
        offsets = lengths_to_offsets(pc.utf8_length(segments).to_numpy() + 1)
        arc_labels, arc_costs = _build_lattice(char_codes, offsets)
        best_arcs = self._viterbi(
            map_characters(arc_labels.ravel(), _encode_character), arc_costs, offsets
        )
        restored = arc_labels[np.arange(len(char_codes)), best_arcs]
        restored[offsets[1:] - 1] = ord("\n")
        lines = pa.array([restored[best_arcs != _DROP].tobytes().decode("utf-32-le")])
        return pc.split_pattern(lines, "\n").flatten()

    def _viterbi(
        self, symbols: np.ndarray, arc_costs: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the best arc for each slot, vectorized across all ambiguous lattices."""
        is_allowed = np.isfinite(arc_costs)
        positions = np.arange(len(arc_costs)) - offsets[offsets_to_row_indices(offsets)]
        is_first = positions % _MAX_LATTICE_SLOTS == 0
        is_last = np.roll(is_first, -1)
        start_slots = np.flatnonzero(is_first)
        ambiguous_slots = np.flatnonzero(
            is_allowed[:, _DROP] | is_allowed[:, _FIRST_LOOKALIKE]
        )
        slots = start_slots[
            np.unique(np.searchsorted(start_slots, ambiguous_slots, "right") - 1)
        ]
        context = np.zeros(len(slots), np.int32)
        path_costs = np.zeros(len(slots), np.float32)
        active, backpointers = np.arange(len(slots)), []
        while len(slots):
            parents, arcs = np.nonzero(is_allowed[slots])
            slots, context = slots[parents], context[parents]
            symbol = symbols[slots * _ARCS + arcs]
            is_dropped = arcs == _DROP
            ngram = context * _SYMBOLS + symbol
            path_costs = (
                path_costs[parents]
                + arc_costs[slots, arcs]
                + self.costs[ngram] * ~is_dropped
            )
            context = np.where(
                is_dropped, context, (ngram % _NUM_CONTEXTS) * (symbol != _BOUNDARY)
            )
            best = _select_best_paths(
                slots * _NUM_CONTEXTS + context * ~is_last[slots], path_costs
            )
            backpointers.append((slots[best], arcs[best], active[parents[best]]))
            active = np.flatnonzero(~is_last[slots[best]])
            slots = slots[best[active]] + 1
            context = context[best[active]]
            path_costs = path_costs[best[active]]

        best_arcs = np.full(len(arc_costs), _KEEP)
        path_indices = np.zeros(0, np.int64)
        for slots, arcs, parents in reversed(backpointers):
            path_indices = np.concatenate(
                [path_indices, np.flatnonzero(is_last[slots])]
            )
            best_arcs[slots[path_indices]] = arcs[path_indices]
            path_indices = parents[path_indices]
        return best_arcs


def _select_best_paths(states: np.ndarray, path_costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum-cost path into each state, taking the first on ties."""
    order = np.argsort(states, kind="stable")
    is_new_state = run_start_mask(states[order])
    min_costs = np.minimum.reduceat(path_costs[order], np.flatnonzero(is_new_state))
    best_paths = order[path_costs[order] == min_costs[np.cumsum(is_new_state) - 1]]
    return best_paths[run_start_mask(states[best_paths])]


def _merge_single_character_runs(words: TokenizedTexts) -> TokenizedTexts:
    """Merge each run of at least `_MIN_SPACED_RUN` single-character tokens into one token."""
    is_single_char = (
        pc.utf8_length(pc.utf8_rtrim(words.vocabulary, ".,;:!?")).to_numpy() <= 1
    )
    single_char_indices = np.flatnonzero(is_single_char[words.codes])
    rows = np.searchsorted(words.offsets, single_char_indices, "right")
    is_run_start = run_start_mask(
        single_char_indices - np.arange(len(single_char_indices)), rows
    )
    run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(single_char_indices))
    is_spaced = np.repeat(run_lengths >= _MIN_SPACED_RUN, run_lengths)
    run_tokens = words.vocabulary.take(words.codes[single_char_indices[is_spaced]])
    runs = join_words(
        lengths_to_offsets(run_lengths[run_lengths >= _MIN_SPACED_RUN]), run_tokens
    )
    codes = words.codes.copy()
    merged_indices = single_char_indices[is_spaced & ~is_run_start]
    codes[single_char_indices[is_spaced & is_run_start]] = len(
        words.vocabulary
    ) + np.arange(len(runs))
    offsets = words.offsets - np.searchsorted(merged_indices, words.offsets)
    return TokenizedTexts(
        pa.concat_arrays([words.vocabulary, runs]),
        np.delete(codes, merged_indices),
        offsets,
    )


def _build_lattice(
    char_codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character and channel cost of each slot's arcs. Each segment ends with a space."""
    arc_labels = np.zeros((len(char_codes), _ARCS), np.int32)
    costs = np.full(arc_labels.shape, np.inf, np.float32)
    arc_labels[:, _KEEP], costs[:, _KEEP] = char_codes, 0
    for leet_char, letters in _LOOKALIKES.items():
        slots = np.flatnonzero(char_codes == ord(leet_char))
        for arc, letter in enumerate(letters, _FIRST_LOOKALIKE):
            arc_labels[slots, arc], costs[slots, arc] = ord(letter), _LOOKALIKE_COST

    is_repeat = ~run_start_mask(char_codes)
    costs[is_repeat, _DROP] = _DOUBLED_COST
    costs[is_repeat & np.roll(is_repeat, -1), _DROP] = _STRETCHED_COST
    costs[is_repeat & np.roll(is_repeat, 1), _DROP] = _SURPLUS_COST
    is_separator = np.isin(char_codes, code_points(_SEPARATORS))
    is_separator[np.concatenate([offsets[:-1], offsets[1:] - 2, offsets[1:] - 1])] = (
        False
    )
    costs[is_separator, _DROP] = _SEPARATOR_COST

    # Segments with no letters, such as numbers, are not obfuscated words and stay unchanged.
    letters = np.add.reduceat(map_characters(char_codes, str.isalpha), offsets[:-1])
    costs[np.repeat(letters == 0, np.diff(offsets)), _DROP:] = np.inf
    return arc_labels, costs


def train_deobfuscator(docs_df: DataFrame) -> Deobfuscator:
    """Train the character language model on every word in the corpus. No labels are required.

    Each task pre-aggregates its n-gram counts, producing at most 32 ** 4 rows.
    """
    texts_df = docs_df.select(text_or_empty().alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_ngrams, "gram long, count long")
    totals = (
        partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_SYMBOLS**_NGRAM_ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    probabilities = _smooth_witten_bell(counts.reshape([_SYMBOLS] * _NGRAM_ORDER))
    return Deobfuscator(-np.log(probabilities).astype(np.float32).ravel())


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SYMBOLS**_NGRAM_ORDER, np.int64)
    padding = " " * (_NGRAM_ORDER - 1)
    for batch in split_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        padded_text = padding.join(
            ["", *words.vocabulary.to_numpy(zero_copy_only=False), ""]
        )
        symbols = map_characters(code_points(padded_text), _encode_character)
        ngrams = np.zeros(len(symbols) - len(padding), np.int32)
        for shift in range(_NGRAM_ORDER):
            ngrams = ngrams * _SYMBOLS + symbols[shift : shift + len(ngrams)]
        frequencies = np.bincount(words.codes, minlength=len(words.vocabulary))
        padded_lengths = pc.utf8_length(words.vocabulary).to_numpy() + len(padding)
        np.add.at(counts, ngrams, np.repeat(frequencies, padded_lengths))
    # Discard n-grams ending in two boundaries, which only come from the padding between words.
    counts[:: _SYMBOLS**2] = 0
    observed_ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed_ngrams, "count": counts[observed_ngrams]})


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell smoothed probabilities of the last axis, conditioned on the others."""
    lower_order_probs = (
        _smooth_witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _SYMBOLS
    )
    context_counts = counts.sum(axis=-1, keepdims=True)
    distinct_counts = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    back_off = np.maximum(
        distinct_counts / (context_counts + distinct_counts), _MIN_BACK_OFF
    )
    return (1 - back_off) * counts / np.maximum(
        context_counts, 1
    ) + back_off * lower_order_probs
