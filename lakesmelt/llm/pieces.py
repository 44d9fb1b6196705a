"""SentencePiece tokenisation with byte offsets into the original text.

Texts are normalised here to track their alignment. The sentencepiece library only tokenises the
distinct normalised words in each batch, and piece boundaries are then mapped to source offsets.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from lakesmelt.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from lakesmelt.llm.corpus import map_texts, split_batches, text_or_empty, expand_struct
from lakesmelt.llm.piece_normalizer import SPACE, SPACE_MARK, CharacterMap, Normalizer


class PieceEncoder:
    """Encodes texts as token ids and source offsets."""

    def __init__(
        self, normalizer: Normalizer, model_proto: bytes, surfaces: list[bytes]
    ) -> None:
        self._normalizer = normalizer
        self._splitter = SentencePieceProcessor(model_proto=model_proto)
        self._sizes = np.array([len(surface) for surface in surfaces], np.int32)
        unk_id = self._splitter.unk_id()
        known_surfaces = surfaces[:unk_id] + surfaces[unk_id + 1 :]
        self._pieces_span_words = any(
            b" " in surface.lstrip(b" ") for surface in known_surfaces
        )

    def encode(self, texts: pa.Array) -> pa.StructArray:
        normalized, alignments = zip(
            *map(self._normalizer.normalize, texts.cast(pa.binary()).to_pylist())
        )
        text_bounds = lengths_to_offsets([len(text) for text in normalized])
        data = np.concatenate(normalized)
        word_bounds = self._word_bounds(data, text_bounds)
        buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_bounds) - 1, buffers)
        words = words.dictionary_encode()
        ids, sizes = (
            array.take(words.indices) for array in self._split(words.dictionary)
        )

        row_offsets = ids.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds)]
        piece_bounds = lengths_to_offsets(sizes.values.to_numpy())
        source_offsets = [
            alignment[piece_bounds[first : end + 1] - start]
            for alignment, start, first, end in zip(
                alignments, text_bounds, row_offsets, row_offsets[1:]
            )
        ]
        offsets = to_list_array(
            row_offsets + np.arange(len(row_offsets)), np.concatenate(source_offsets)
        )
        return pa.StructArray.from_arrays(
            [to_list_array(row_offsets, ids.values), offsets],
            ["token_ids", "token_offsets"],
        )

    def _word_bounds(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return the byte offsets of boundaries that no piece can span."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._pieces_span_words:
            is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _split(self, words: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Tokenise each word, returning its token ids and their sizes in normalised bytes."""
        word_bytes = words.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(
            self._splitter.encode(word_bytes, num_threads=1), pa.list_(pa.int32())
        )
        flat_ids = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        sizes = self._sizes[flat_ids]
        unk_positions = np.flatnonzero(flat_ids == self._splitter.unk_id())
        for index in np.unique(np.searchsorted(offsets, unk_positions, "right") - 1):
            pieces = self._splitter.encode(word_bytes[index].decode(), out_type=str)
            sizes[offsets[index] : offsets[index + 1]] = [
                len(_spelled(piece)) for piece in pieces
            ]
        return ids, to_list_array(offsets, sizes)


class PieceDecoder:
    """Decodes token ids back into text."""

    def __init__(
        self, normalizer: Normalizer, surfaces: list[bytes], is_word_start: list[bool]
    ):
        strip_space = normalizer.adds_prefix_space or normalizer.squeezes_spaces
        leading = [
            text[strip_space and is_start :]
            for text, is_start in zip(surfaces, is_word_start)
        ]
        self._count = len(surfaces)
        self._is_control = np.array([not text for text in surfaces])
        # Store the regular surface forms, followed by their start-of-text variants.
        self._surfaces = pa.array(surfaces + leading, pa.binary())
        self._ends_start = np.array(
            [
                bool(text)
                for text in (leading if normalizer.squeezes_spaces else surfaces)
            ]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        if np.any((flat_ids < 0) | (flat_ids >= self._count)):
            raise ValueError(f"Token ids must be from 0 to {self._count - 1}.")
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        offsets = lengths_to_offsets(lengths)
        non_empty = np.append(np.flatnonzero(self._ends_start[flat_ids]), len(flat_ids))
        prefix_lengths = (
            non_empty[np.searchsorted(non_empty, offsets[:-1])] + 1 - offsets[:-1]
        )
        surface_ids = flat_ids.astype(np.int32)
        surface_ids[
            concat_ranges(offsets[:-1], np.minimum(prefix_lengths, lengths))
        ] += self._count
        # Control tokens end a byte sequence, so decode the segments between them separately.
        control_positions = np.flatnonzero(self._is_control[flat_ids])
        bounds = np.sort(np.concatenate([offsets, control_positions]))
        segments = _decode_utf8(
            pc.binary_join(to_list_array(bounds, self._surfaces.take(surface_ids)), b"")
        )
        segment_offsets = np.arange(len(offsets)) + np.searchsorted(
            control_positions, offsets
        )
        return pc.binary_join(to_list_array(segment_offsets, segments), "")


def _decode_utf8(encoded: pa.Array) -> pa.Array:
    try:
        return encoded.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            text.decode(errors="surrogateescape") for text in encoded.to_pylist()
        )
        return pa.array([re.sub("[\udc80-\udcff]", "\ufffd", text) for text in escaped])


def _spelled(piece: str) -> bytes:
    return piece.replace(SPACE_MARK, " ").encode()


class PieceModel(NamedTuple):
    encoder: PieceEncoder
    decoder: PieceDecoder


def load_piece_model(path: str | os.PathLike) -> PieceModel:
    """Load a `.model` file. The model is serialised with tasks, so executors don't need the file."""
    model = ModelProto.FromString(Path(path).read_bytes())
    spec = model.normalizer_spec
    piece_types = ModelProto.SentencePiece
    charsmap = spec.precompiled_charsmap
    unsupported = {
        "spaces at the end of pieces": model.trainer_spec.treat_whitespace_as_suffix,
        "denormalisation rules": model.denormalizer_spec.precompiled_charsmap,
        "unescaped spaces": not spec.escape_whitespaces,
        "both a character map and user-defined pieces": charsmap
        and any(piece.type == piece_types.USER_DEFINED for piece in model.pieces),
    }
    for feature, is_used in unsupported.items():
        if is_used:
            raise ValueError(f"Models with {feature} are not supported.")

    def get_surface(piece: ModelProto.SentencePiece) -> bytes:
        if piece.type == piece_types.BYTE:
            return bytes([int(piece.piece.strip("<>"), 16)])
        if piece.type == piece_types.UNKNOWN:
            return model.trainer_spec.unk_surface.encode()
        return b"" if piece.type == piece_types.CONTROL else _spelled(piece.piece)

    surfaces = [get_surface(piece) for piece in model.pieces]
    is_word_start = [piece.piece.startswith(SPACE_MARK) for piece in model.pieces]
    character_map = CharacterMap(charsmap) if charsmap else None
    normalizer = Normalizer(
        character_map, spec.add_dummy_prefix, spec.remove_extra_whitespaces
    )
    # Disable the library's normalisation, as its input is already normalised.
    spec.precompiled_charsmap = b""
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
    return PieceModel(
        PieceEncoder(normalizer, model.SerializeToString(), surfaces),
        PieceDecoder(normalizer, surfaces, is_word_start),
    )


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenise `text`, adding `token_ids` (no BOS or EOS) and `token_offsets` (one extra entry).

    Token i covers the UTF-8 bytes of `text` from offset i up to offset i + 1. If a character is
    split across several tokens, its bytes are assigned to the last one. No shuffle is required.

    A null or empty text produces no tokens, and there is no text length limit. Rows are encoded
    independently, regardless of ids or duplicates. Empty input produces empty output.
    """
    result_type = "token_ids array<int>, token_offsets array<int>"
    return expand_struct(
        docs, map_texts(model.encoder.encode, result_type, text_or_empty())
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, into: str = "decoded_text"
) -> DataFrame:
    """Decode `token_ids` and add the text as the column named by `into`.

    Null or empty arrays decode to an empty string, and each invalid UTF-8 byte is replaced with
    U+FFFD. Ids outside the model's vocabulary raise an error.
    """
    decoder = model.decoder

    @F.arrow_udf("string")
    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(pa.record_batch({"ids": ids}) for ids in arrays):
            yield decoder.decode(batch["ids"])

    return df.withColumn(into, decode("token_ids"))
