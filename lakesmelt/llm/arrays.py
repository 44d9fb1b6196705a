"""Vectorized operations on text batches, avoiding per-word and per-character Python loops.

Values from multiple rows are stored contiguously in one flat array. `offsets` holds the start
index of each row, followed by the total number of values.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first position and each one where any column differs from its previous value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def join_words(offsets: np.ndarray, words: pa.Array) -> pa.Array:
    """Join each row's words with spaces."""
    return pc.binary_join(to_list_array(offsets, words), pa.scalar(" ", words.type))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `width` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, width):
        combined *= 0x9E3779B97F4A7C15
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def map_characters(char_codes: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Apply a function to code points, calling it once for each distinct character."""
    unique_codes = np.flatnonzero(np.bincount(char_codes))
    lookup = np.zeros(unique_codes.max(initial=0) + 1, np.int32)
    lookup[unique_codes] = [func(chr(code)) for code in unique_codes]
    return lookup[char_codes]


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace and dictionary-encoded as `codes` into a `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        tokenized = cls(
            encoded.dictionary, encoded.indices.to_numpy(), tokens.offsets.to_numpy()
        )
        return tokenized._respelled(tokenized.vocabulary)

    def folded(self) -> TokenizedTexts:
        """Lowercase the words and keep only letters, combining marks and digits."""
        lowercased = pc.utf8_lower(self.vocabulary)
        has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
        stripped = pc.replace_substring_regex(
            lowercased.filter(has_non_alnum), r"[^\pL\pM\pN]+", ""
        )
        return self._respelled(
            pc.replace_with_mask(lowercased, has_non_alnum, stripped)
        )

    def _respelled(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Return a copy that uses `vocabulary`, dropping words that map to an empty string."""
        is_empty = (pc.binary_length(vocabulary).to_numpy() == 0)[self.codes]
        offset_shifts = np.searchsorted(np.flatnonzero(is_empty), self.offsets)
        return TokenizedTexts(
            vocabulary, self.codes[~is_empty], self.offsets - offset_shifts
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        vocab = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return vocab_hashes[self.codes]

    def spelled(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode each span of the flat word array into a space-separated string."""
        words = self.vocabulary.take(self.codes[concat_ranges(starts, lengths)])
        return join_words(lengths_to_offsets(lengths), words)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and flat start position of each `width`-word n-gram in each text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return offsets_to_row_indices(lengths_to_offsets(counts)), concat_ranges(
            self.offsets[:-1], counts
        )
