"""Test that rebuilt SentencePiece models encode and decode full texts like the reference library."""

import struct
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from cinetill.llm.arrays import Ragged
from cinetill.llm.piece_codec import CodecBackend, PieceCodec
from cinetill.llm.piece_model import PieceType, PieceModel
from cinetill.llm.tokenizing import TOKEN_DTYPE, find_tokenizer_file
from tests.llm.corpora import make_edge_case_documents, generate_prose
from tests.llm.test_tokenizing import awkward_texts
from tests.support import to_multiset

MODEL_FILE = "piece_bpe_32k.model"


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    size, varint_prefix = len(payload), b""
    while size > 127:
        size, varint_prefix = size >> 7, varint_prefix + bytes([size & 127 | 128])
    return bytes([field_number << 3 | 2]) + varint_prefix + bytes([size]) + payload


def build_unigram_model(byte_fallback: bool, normalizer_spec: bytes) -> bytes:
    """Build a serialized unigram model with synthetic pieces and scores."""
    rng = Random(1)
    words = generate_prose(rng, 300).replace(" ", " ▁").split()
    subwords = sorted(
        {word[i : i + n] for word in words for i in range(len(word)) for n in (1, 2, 4)}
    )
    pieces = [
        ("<unk>", PieceType.UNKNOWN),
        ("<s>", PieceType.CONTROL),
        ("</s>", PieceType.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, PieceType.NORMAL) for text in subwords]
    model_proto = b""
    for text, piece_type in pieces:
        score = -rng.uniform(2, 12) if piece_type == PieceType.NORMAL else 0
        model_proto += encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )
    return (
        model_proto
        + encode_protobuf_field(2, bytes([24, 1, 152, 2, byte_fallback]))
        + encode_protobuf_field(3, normalizer_spec)
    )


def assert_matches_sentencepiece(model_proto: bytes, texts: list[str]) -> None:
    backend = CodecBackend(model_proto, threads=2)
    reference = SentencePieceProcessor(model_proto=model_proto)
    expected = reference.encode(texts)
    ids = backend.encode(pa.array(texts))
    assert [row.tolist() for row in ids] == expected
    assert backend.decode(ids).to_pylist() == [
        reference.decode(row) for row in expected
    ]
    assert all(backend.verified(pa.array(texts))["parity"].to_pylist())


def test_bpe_model_matches_reference_on_edge_cases_and_repeated_spaces():
    repeated_char_texts = [f"{' ' * n}a{' ' * n}b{'=' * n}{'a' * n}" for n in range(40)]
    model_proto = find_tokenizer_file(MODEL_FILE).read_bytes()
    assert PieceModel(model_proto).splits_words
    assert_matches_sentencepiece(model_proto, awkward_texts(1) + repeated_char_texts)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_with_character_map_matches_reference(byte_fallback):
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    texts = [generate_prose(Random(n), 30) for n in range(50)]
    texts += ["", "  ", "  the \t of\n", "ﬁ ① Ａ", "🎬🎬 the🎬", "<s> <unk> <0x41>"]
    model_proto = build_unigram_model(
        byte_fallback, normalizer.serialized_normalizer_spec()
    )
    assert_matches_sentencepiece(model_proto, texts)


def test_incorrect_word_boundary_fails_parity_check(monkeypatch):
    backend = CodecBackend(find_tokenizer_file("piece_bpe_32k.model").read_bytes())
    monkeypatch.setattr("cinetill.llm.tokenizing.word_starts", lambda texts: [2])
    assert backend.verified(pa.array(["the"]))["parity"].to_pylist() == [False]


def test_incorrectly_rebuilt_model_fails_parity_check(monkeypatch):
    monkeypatch.setattr(PieceModel, "_merges", lambda _: [])
    result = CodecBackend(find_tokenizer_file(MODEL_FILE).read_bytes()).verified(
        pa.array(["the cat", ""])
    )
    assert result["parity"].to_pylist() == [False, True]


def test_decode_matches_reference_on_control_pieces_and_invalid_bytes():
    model_proto = find_tokenizer_file(MODEL_FILE).read_bytes()
    reference = SentencePieceProcessor(model_proto=model_proto)
    rows = [[1, *reference.encode("a cat"), 2], [1], [], [0, 272], [272, 200, 272]]
    ids = Ragged.of_lengths(
        np.array(sum(rows, []), TOKEN_DTYPE), [len(row) for row in rows]
    )
    assert CodecBackend(model_proto).decode(ids).to_pylist() == [
        reference.decode(row) for row in rows
    ]


def test_edge_case_documents_round_trip(spark, documents):
    rows = make_edge_case_documents()
    codec = PieceCodec(spark, find_tokenizer_file(MODEL_FILE))
    reference = SentencePieceProcessor(model_file=str(find_tokenizer_file(MODEL_FILE)))
    encoded = [(row[0], reference.encode(row[1] or "")) for row in rows]
    assert to_multiset(codec.verified(documents(rows))) == to_multiset(
        (doc_id, len(ids), ids, True, True) for doc_id, ids in encoded
    )
    decoded = documents(rows).select(
        codec.decode(codec.encode(F.col("text"))).alias("text")
    )
    assert to_multiset(decoded) == to_multiset([row[1] or ""] for row in rows)


def test_handles_null_ids_and_empty_input(spark, frame, documents):
    codec = PieceCodec(spark, find_tokenizer_file(MODEL_FILE))
    ids = frame("ids array<int>", [(None,), ([None, 272],)])
    assert to_multiset(
        ids.select(codec.decode(F.col("ids")).alias("text"))
    ) == to_multiset([("",), ("the",)])
    assert codec.verified(documents([])).collect() == []


def test_decoder_caches_pieces_instead_of_words():
    rng = Random(5)
    texts = [
        " ".join("".join(rng.choices("abcd", k=12)) for _ in range(100))
        for _ in range(50)
    ]
    backend = CodecBackend(find_tokenizer_file(MODEL_FILE).read_bytes())
    ids = backend.encode(pa.array(texts))
    assert backend.decode(ids).to_pylist() == texts
    assert len(backend._decoder._words) == len(np.unique(ids.values))
