import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from lakesmelt.llm import queries
from lakesmelt.llm.pieces import decode_pieces, encode_pieces, load_piece_model
from lakesmelt.llm.tables import PIECE_MODEL_FILE, load_default_piece_model
from tests.llm.support import EDGE_CASE_TEXTS, documents, sha256
from tests.support import assert_rows_equal, frame, sample_dir, read_table_rows

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL_FILE
FRAGMENTS = [
    *"  \t\nab.é▁ﬁ①Ａ漢😀\u200b\u00a0\x00\x01",
    "e\u0301",
    "ｶﾞ",
    "the",
    "<s>",
    "<0x41>",
]


def variant(folder, rules=None, squeezes=False, prefix=True, byte_fallback=True):
    """Write a copy of the default model with the given normalization and byte fallback
    settings, and return its path.
    """
    model = ModelProto.FromString(MODEL_PATH.read_bytes())
    spec = model.normalizer_spec
    if rules:
        charsmap_path = (
            Path(sentencepiece.__file__).parent / "package_data" / f"{rules}.bin"
        )
        spec.precompiled_charsmap = charsmap_path.read_bytes()
    spec.remove_extra_whitespaces, spec.add_dummy_prefix = squeezes, prefix
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    (folder / "variant.model").write_bytes(model.SerializeToString())
    return str(folder / "variant.model")


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"prefix": False},
        {"squeezes": True},
        {"rules": "nfkc_cf"},
        {"rules": "nmt_nfkc", "squeezes": True},
        {"byte_fallback": False},
    ],
    ids=str,
)
def test_ids_spans_and_decoding_match_sentencepiece(tmp_path, settings):
    path = variant(tmp_path, **settings)
    rng = random.Random(0)
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    model = load_piece_model(path)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(3_000)
    ]
    for text, encoded in zip(texts, model.encoder.encode(pa.array(texts)).to_pylist()):
        pieces, offsets = (
            reference.encode_as_proto(text).pieces,
            encoded["token_offsets"],
        )
        spans = list(zip(encoded["token_ids"], offsets, offsets[1:]))
        assert spans == [(piece.id, piece.begin, piece.end) for piece in pieces], repr(
            text
        )

    candidate_ids = [*range(300), *[0, 1, 2, reference.piece_to_id("▁")] * 30]
    sequences = reference.encode(texts) + [
        rng.choices(candidate_ids, k=i % 7) for i in range(3_000)
    ]
    for ids, decoded in zip(
        sequences, model.decoder.decode(pa.array(sequences)).to_pylist()
    ):
        assert decoded == reference.decode(ids), ids


def test_query_matches_sentencepiece(spark):
    folder = sample_dir("sf0.001")
    reference = sentencepiece.SentencePieceProcessor(model_file=str(MODEL_PATH))
    expected = []
    for row in read_table_rows(folder, "documents"):
        ids = reference.encode(row["text"])
        digests = sha256(",".join(map(str, ids))), sha256(reference.decode(ids))
        expected.append((row["doc_id"], len(ids), *digests, len(row["text"].encode())))
    assert_rows_equal(queries.piece_round_trip(spark, folder), expected)


def test_token_spans_reconstruct_original_bytes(spark):
    for row in encode_pieces(
        documents(spark, EDGE_CASE_TEXTS), load_default_piece_model()
    ).collect():
        source, offsets = (row.text or "").encode(), row.token_offsets
        assert len(offsets) == len(row.token_ids) + 1
        assert (
            b"".join(source[start:end] for start, end in zip(offsets, offsets[1:]))
            == source
        )


def test_decode_returns_empty_string_for_null_and_rejects_out_of_range_ids(spark):
    model = load_default_piece_model()
    decoded_df = decode_pieces(frame(spark, "token_ids array<int>", None, []), model)
    assert_rows_equal(decoded_df.select("decoded_text"), [("",), ("",)])
    with pytest.raises(ValueError, match="Token ids"):
        model.decoder.decode(pa.array([[32_000]]))
