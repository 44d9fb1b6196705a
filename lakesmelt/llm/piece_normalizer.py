"""SentencePiece normalisation with byte-level alignment to the source text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lakesmelt.llm.arrays import concat_ranges

SPACE = 0x20

# The marker SentencePiece uses to represent a space.
SPACE_MARK = "\u2581"


class CharacterMap:
    """Precompiled normalisation rules: a double-array trie over UTF-8 bytes, plus replacements."""

    def __init__(self, charsmap: bytes) -> None:
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).astype(np.int64)
        # Unpack the bit fields of each trie unit.
        self._labels = units & 0x800000FF
        self._ends_rule = (units & 0x100) != 0
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_size)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def apply(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Apply the rules by greedy longest-prefix match, given character byte offsets `starts`.

        Return the normalised bytes, the source offset of each byte, and the offset of the first
        deleted character.
        """
        widths = np.diff(starts, append=len(data))
        match_lengths, replacement_starts = self._longest_rules(data, starts)
        has_match = match_lengths > 0
        replacement_ends = self._terminators[
            np.searchsorted(self._terminators, replacement_starts)
        ]
        sizes = np.where(has_match, replacement_ends - replacement_starts, widths)
        is_deleted = sizes == 0
        # A multi-character match consumes its characters and overrides matches starting inside it.
        next_index = 0
        for index in np.flatnonzero(match_lengths > widths):
            if index >= next_index:
                next_index = np.searchsorted(
                    starts, starts[index] + match_lengths[index]
                )
                sizes[index + 1 : next_index], is_deleted[index + 1 : next_index] = (
                    0,
                    False,
                )
        buffer_starts = np.where(has_match, len(data) + replacement_starts, starts)
        buffer = np.concatenate([data, self._replacements])
        first_deleted = starts[is_deleted].min(initial=len(data))
        return (
            buffer[concat_ranges(buffer_starts, sizes)],
            np.repeat(starts, sizes),
            first_deleted,
        )

    def _longest_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest trie match's byte length and replacement offset at all starts at once."""
        lengths, replacement_starts = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._offsets[0])
        # 0xFF never occurs in UTF-8, so it acts as a sentinel that ends every traversal.
        padded, depth = np.append(data, 0xFF), 0
        while len(active):
            labels = padded[starts[active] + depth]
            nodes, depth = nodes ^ labels, depth + 1
            has_transition = self._labels[nodes] == labels
            active = active[has_transition]
            nodes = nodes[has_transition]
            is_match = self._ends_rule[nodes]
            nodes = nodes ^ self._offsets[nodes]
            lengths[active[is_match]], replacement_starts[active[is_match]] = (
                depth,
                self._values[nodes[is_match]],
            )
        return lengths, replacement_starts


@dataclass(frozen=True)
class Normalizer:
    character_map: CharacterMap | None
    adds_prefix_space: bool
    squeezes_spaces: bool

    def normalize(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised bytes and their offsets in `text`, including a final end offset."""
        data = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
        first_deleted = len(text)
        if self.character_map is not None:
            data, offsets, first_deleted = self.character_map.apply(data, starts)
        elif len(starts) == len(data):
            offsets = starts
        else:
            offsets = np.repeat(starts, np.diff(starts, append=len(data)))
        offsets = np.append(offsets, np.int32(len(text)))
        if self.squeezes_spaces:
            is_space = data == SPACE
            extra_spaces = np.flatnonzero(is_space & np.append(True, is_space)[:-1])
            data = np.delete(data, extra_spaces)
            offsets = np.delete(offsets, extra_spaces)
        data, offsets = _replace_space_marks(data, offsets)
        if self.adds_prefix_space and text:
            start = np.int32(min(offsets[0], first_deleted))
            data = np.append(np.uint8(SPACE), data)
            offsets = np.append(start, offsets)
        if self.squeezes_spaces:
            size = len(data.tobytes().rstrip(b" "))
            data, offsets = data[:size], offsets[: size + 1]
        return data, offsets


def _replace_space_marks(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace literal space markers with spaces, as SentencePiece cannot distinguish the two."""
    mark, text = SPACE_MARK.encode(), data.tobytes()
    if mark not in text:
        return data, offsets
    starts = np.flatnonzero(
        (data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2])
    )
    replaced = np.frombuffer(text.replace(mark, b" "), np.uint8)
    return replaced, np.delete(offsets, np.concatenate([starts + 1, starts + 2]))
