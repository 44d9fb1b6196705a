"""An LSH index for finding word sequences within a small edit distance of the indexed items.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each
step emits the current word and advances by a random bit determined by the word and step. Walks over
similar sequences resynchronize after an edit, so a small edit distance maps to a small Hamming
distance. Each band of steps has one hash table, keyed by a random sample of its coordinates.

An item is indexed in every band its walk covers before reaching the item's end, so a query window
is compared only over the item's length. A window starts at every word of a text. Walks that
converge never diverge again and are deduplicated, which keeps matching cheap for long items.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lakesmelt.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

_BAND_STEPS, _SAMPLED_STEPS = 10, 8

# Keys that cover fewer words than this produce too many false positives.
_MIN_KEY_WORDS = 4

# Number of randomly edited item copies used to estimate recall.
_RECALL_PROBES = 1_000
_MAX_EMBEDDINGS = 64


@dataclass(frozen=True)
class Band:
    """An LSH band of consecutive walk steps, each with a hash multiplier and a sampling flag."""

    multipliers: np.ndarray
    is_sampled: np.ndarray

    def walk(
        self, symbols: np.ndarray, positions: np.ndarray, trace: list | None = None
    ) -> np.ndarray:
        """Advance `positions` through the band in place and return each walk's hash key."""
        keys = np.zeros(len(positions), np.uint32)
        for multiplier, is_sampled in zip(self.multipliers, self.is_sampled):
            hashes = symbols.take(positions, mode="clip")
            hashes *= multiplier
            if is_sampled:
                keys += hashes
                if trace is not None:
                    trace.append(positions.copy())
            hashes >>= 31
            positions += hashes
        return keys


class Table:
    """A band's hash table, mapping keys to items and the word offsets where the band starts."""

    def __init__(
        self, band: Band, keys: np.ndarray, items: np.ndarray, words: np.ndarray
    ) -> None:
        order = np.argsort(keys)
        self.band = band
        self.keys = keys[order]
        self.items = items[order]
        self.words = words[order]
        # A bitmap of key prefixes filters out nearly all windows before the binary search.
        self._shift = 32 - min(len(keys).bit_length() + 7, 20)
        self._is_used = np.zeros(1 << (32 - self._shift), bool)
        self._is_used[keys >> self._shift] = True

    def probe(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Advance `positions` in place and return hits as (position, item, word offset in item)."""
        starts = positions.copy()
        keys = self.band.walk(symbols, positions)
        candidates = np.flatnonzero(self._is_used.take(keys >> self._shift))
        lower_bounds = np.searchsorted(self.keys, keys[candidates])
        counts = np.searchsorted(self.keys, keys[candidates], "right") - lower_bounds
        hits = concat_ranges(lower_bounds, counts)
        return np.stack(
            [np.repeat(starts[candidates], counts), self.items[hits], self.words[hits]],
            1,
        )


Embedding = Sequence[Table]


def find_hits(embeddings: Sequence[Embedding], symbols: np.ndarray) -> np.ndarray:
    """Return the hits for all windows as rows of (position, item, word offset in item)."""
    hits = [np.zeros((0, 3), np.int64)]
    for tables in embeddings:
        positions = np.arange(len(symbols))
        for table in tables:
            hits.append(table.probe(symbols, positions))
            positions = positions.compress(run_start_mask(positions))
    return np.concatenate(hits)


def build_index(
    symbols: np.ndarray,
    offsets: np.ndarray,
    max_edits: np.ndarray,
    target_recall: float,
) -> list[Embedding]:
    """Add embeddings until recall on item copies with `max_edits` edits reaches `target_recall`.

    Recall is higher for copies with fewer edits, and exact matches are always found.
    """
    rng = np.random.default_rng(0)
    probes, probe_offsets, source_items = _generate_edited_copies(
        symbols, offsets, max_edits, rng
    )
    is_found = np.zeros(len(source_items), bool)
    embeddings = []
    while is_found.sum() < target_recall * len(source_items):
        if len(embeddings) == _MAX_EMBEDDINGS:
            raise ValueError(
                f"Recall stays at {is_found.mean():.2f}; allow fewer edits."
            )
        embeddings.append(_build_embedding(symbols, offsets, rng))
        positions, items, _ = find_hits(embeddings[-1:], probes).T
        probe_indices = np.searchsorted(probe_offsets, positions, "right") - 1
        is_found[probe_indices[source_items[probe_indices] == items]] = True

    # Add fallback keys for unindexed items. An n-step walk always stays within the first n words.
    steps = np.minimum(np.diff(offsets), 2 * _BAND_STEPS)
    for table in (table for tables in embeddings for table in tables):
        steps[table.items] = 0
    for num_steps in np.unique(steps[steps > 0]):
        band = _random_band(num_steps, num_steps, rng)
        items = np.flatnonzero(steps == num_steps)
        keys = band.walk(symbols, offsets[items])
        embeddings.append([Table(band, keys, items, np.zeros_like(items))])
    return embeddings


def _random_band(num_steps: int, num_samples: int, rng: np.random.Generator) -> Band:
    multipliers = rng.integers(1 << 32, size=num_steps, dtype=np.uint32) | 1
    return Band(multipliers, rng.permutation(num_steps) < num_samples)


def _build_embedding(
    symbols: np.ndarray, offsets: np.ndarray, rng: np.random.Generator
) -> Embedding:
    items = np.flatnonzero(np.diff(offsets))
    positions, tables = offsets[items], []
    while len(items):
        band = _random_band(_BAND_STEPS, _SAMPLED_STEPS, rng)
        trace = []
        word_offsets = positions - offsets[items]
        ends = offsets[items + 1]
        keys = band.walk(symbols, positions, trace)
        words_covered = 1 + np.count_nonzero(np.diff(trace, axis=0), axis=0)
        is_valid = (trace[-1] < ends) & (words_covered >= _MIN_KEY_WORDS)
        tables.append(
            Table(band, keys[is_valid], items[is_valid], word_offsets[is_valid])
        )
        is_active = positions + _MIN_KEY_WORDS <= ends
        items = items[is_active]
        positions = positions[is_active]
    return tables


def _generate_edited_copies(
    symbols: np.ndarray,
    offsets: np.ndarray,
    max_edits: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample items, randomly substitute, insert and delete words, and add a random prefix."""
    editable_items = np.flatnonzero(max_edits)
    source_items = rng.choice(
        editable_items, _RECALL_PROBES if len(editable_items) else 0
    )
    copies = []
    for item in source_items:
        words = symbols[offsets[item] : offsets[item + 1]].tolist()
        for position in sorted(
            rng.choice(len(words), max_edits[item], False), reverse=True
        ):
            random_word = int(rng.integers(1 << 32))
            edits = [random_word], [random_word, words[position]], []
            words[position : position + 1] = edits[rng.integers(len(edits))]
        copies.append(rng.integers(1 << 32, size=_BAND_STEPS).tolist() + words)
    flat_symbols = np.array([word for copy in copies for word in copy], np.uint32)
    return (
        flat_symbols,
        lengths_to_offsets([len(copy) for copy in copies]),
        source_items,
    )


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of `text` closest to `pattern`.

    Uses the bit-parallel algorithm of Myers (1999), with one bit per pattern word. `vp`/`vn` and
    `hp`/`hn` are the positive/negative vertical and horizontal delta vectors, and `d0` marks zero
    diagonal deltas.
    """
    match_masks: dict[int, int] = {}
    for index, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << index
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, word in enumerate(text, 1):
        eq = match_masks.get(word, 0) | vn
        d0 = ((eq & vp) + vp ^ vp) | eq
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        best = min(best, (distance, end))
    return best
