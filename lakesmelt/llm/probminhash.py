"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lakesmelt.llm.arrays import (
    TokenizedTexts,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    window_hashes,
)

# The odd constant that SplitMix64 adds to its state for each random number.
_STRIDE = 0x9E3779B97F4A7C15

# Number of shingles per chunk when summing shared weights.
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class Shingles:
    """The distinct shingle hashes of each text, in ascending order, with their counts."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build lowercase word shingles. A text of fewer than `width` words yields one shingle."""
        words = TokenizedTexts.of(texts)
        hashes = TokenizedTexts(
            pc.utf8_lower(words.vocabulary), words.codes, words.offsets
        ).hashes()
        padding = np.maximum(width - words.counts, 0)
        windows = window_hashes(
            np.insert(hashes, np.repeat(words.offsets[1:], padding), 0), width
        )
        bounds = lengths_to_offsets(words.counts + padding)
        sorted_hashes = [
            np.sort(windows[a : b - width + 1]) for a, b in zip(bounds, bounds[1:])
        ]
        flat = np.concatenate(sorted_hashes)
        offsets = lengths_to_offsets(np.diff(bounds) - width + 1)
        run_starts = np.flatnonzero(
            run_start_mask(flat, offsets_to_row_indices(offsets))
        )
        counts = np.diff(run_starts, append=len(flat))
        return cls(flat[run_starts], counts, np.searchsorted(run_starts, offsets))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def _of_text(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        return self.hashes[row_slice], self.counts[row_slice]

    def shares(self) -> np.ndarray:
        """Return the shingle weights, normalized to sum to 1 within each text."""
        totals = np.add.reduceat(self.counts, self.offsets[:-1])
        return self.counts / totals[offsets_to_row_indices(self.offsets)]

    def digest(self, row: int) -> bytes:
        return xxhash.xxh3_128_digest(
            b"".join(part.tobytes() for part in self._of_text(row))
        )

    def signatures(self, size: int) -> np.ndarray:
        """Compute a ProbMinHash signature (Ertl, 2020) of `size` registers for each text.

        Two texts match in a register with probability equal to their similarity. Each shingle
        seeds a Poisson process whose rate is its count. Each arrival goes to a random register,
        which keeps the earliest shingle. A process stops once it passes the maximum time in its
        text's registers, so most shingles of a long text need only one draw.
        """
        min_times = np.full(len(self) * size, np.inf)
        signatures = np.zeros(len(self) * size, np.uint64)
        shingles = self.hashes
        rates = self.counts
        rows = offsets_to_row_indices(self.offsets)
        last_times, n_draws = np.zeros(len(shingles)), 0
        while len(shingles):
            # Short texts need many draws per shingle, so sample in batches of increasing size.
            steps = (
                np.arange(n_draws, n_draws + 1 + n_draws // 4, dtype=np.uint64)[:, None]
                + 1
            )
            bits = mix64(shingles + steps * _STRIDE)
            intervals = -np.log(((bits >> 24).view(np.int64) + 0.5) / 2.0**40) / rates
            times = last_times + (
                np.cumsum(intervals, axis=0) if len(steps) > 1 else intervals
            )
            registers = rows * size + ((bits & 0xFFFFFF).view(np.int64) * size >> 24)
            np.minimum.at(min_times, registers.ravel(), times.ravel())
            min_indices = np.flatnonzero(min_times[registers] == times)
            signatures[registers.ravel()[min_indices]] = shingles[
                min_indices % len(shingles)
            ]
            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, size).max(axis=1)[rows]
            )
            shingles = shingles[active]
            rates = rates[active]
            rows = rows[active]
            last_times = times[-1][active]
            n_draws = n_draws + len(steps)
        return signatures.reshape(-1, size)

    def similarity(self, left_row: int, right_row: int) -> float:
        """Return the probability Jaccard similarity: sum_i 1 / sum_j max(x_j / x_i, y_j / y_i).

        The outer sum is over the shared shingles i. Sorting by x / y splits each inner sum into a
        prefix of y and a suffix of x. Without repeated shingles this is the standard Jaccard index.
        """
        (left, all_x), (right, all_y) = self._of_text(left_row), self._of_text(
            right_row
        )
        positions = np.minimum(np.searchsorted(right, left), len(right) - 1)
        is_shared = right[positions] == left
        x = all_x[is_shared]
        y = all_y[positions[is_shared]]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix = all_x.sum() - np.cumsum(x)
        y_prefix = all_y.sum() - y.sum() + np.cumsum(y)
        return float(np.sum(1 / (x_suffix / x + y_prefix / y)))

    def similarity_bounds(self, split: int) -> np.ndarray:
        """Return pairwise similarity upper bounds between texts `[:split]` and `[split:]`.

        If the shared shingles account for fractions a and b of two texts' weights, the similarity
        is at most 1 / (1/a + 1/b - 1). The bound is exact when no shingle repeats.
        """
        rows = offsets_to_row_indices(self.offsets)
        split_offset = self.offsets[split]
        order = np.argsort(self.hashes)
        is_group_start = run_start_mask(self.hashes[order])
        group_starts = np.flatnonzero(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        is_shared = np.minimum.reduceat(order, group_starts) < split_offset
        is_shared &= np.maximum.reduceat(order, group_starts) >= split_offset
        indices = order[is_shared[group_ids]]
        columns = (np.cumsum(is_shared) - 1)[group_ids[is_shared[group_ids]]]
        norm_weights = self.shares()
        a, b = np.zeros((2, split, len(self) - split))
        for start in range(0, is_shared.sum(), _MATRIX_COLUMNS):
            chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
            weights = np.zeros((len(self), columns[chunk][-1] - start + 1))
            weights[rows[indices[chunk]], columns[chunk] - start] = norm_weights[
                indices[chunk]
            ]
            a += weights[:split] @ np.sign(weights[split:]).T
            b += np.sign(weights[:split]) @ weights[split:].T
        return a * b / np.maximum(a + b - a * b, np.finfo(float).tiny)
