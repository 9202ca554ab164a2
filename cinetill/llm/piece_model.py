"""Parse a SentencePiece model file and rebuild the model from ``tokenizers`` components."""

import struct
from collections import defaultdict
from collections.abc import Iterator
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

from cinetill.llm.arrays import Ragged
from cinetill.llm.tokenizing import word_starts

WORD_START_MARKER = "▁"

# Protobuf field numbers, one line per message: model, piece, trainer spec, normaliser spec.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
# Sizes in bytes of protobuf's fixed-width wire types.
_FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}
# Splits literal text such as "<0x41>" so that it is not tokenized as the byte piece of that name.
_BYTE_PIECE_PATTERN = r"<(?=0x[0-9A-F]{2}>)"


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


class PieceModel:
    """A unigram or BPE model that uses a word-start marker; other models raise ``ValueError``."""

    def __init__(self, file: bytes):
        messages = defaultdict(list)
        for field_number, value in _fields(file):
            if field_number in (_PIECES, _TRAINER, _NORMALISER):
                messages[field_number].append(dict(_fields(value)))
        self.pieces = [_parse_piece(fields) for fields in messages[_PIECES]]
        self._trainer, self._rules = (
            (messages[field] or [{}])[-1] for field in (_TRAINER, _NORMALISER)
        )
        self._algorithm = self._trainer.get(_ALGORITHM, _UNIGRAM)
        self.dummy_prefix = bool(self._rules.get(_DUMMY_PREFIX, True))
        if self._algorithm not in (_UNIGRAM, _BPE):
            raise ValueError("Only unigram and BPE models are supported.")
        if self._trainer.get(_MARKER_AS_SUFFIX) or not self._rules.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError("Only models whose marker starts words are supported.")

    @property
    def splits_words(self) -> bool:
        """True if no piece spans a word boundary."""
        piece_texts = (
            p.text
            for p in self.pieces
            if p.kind in (PieceType.NORMAL, PieceType.USER_DEFINED)
        )
        padded_texts = pa.array(
            f"a{text.replace(WORD_START_MARKER, ' ')}a" for text in piece_texts
        )
        texts = Ragged.of_texts(padded_texts)
        return np.isin(word_starts(texts), [texts.bounds + 1, texts.bounds - 1]).all()

    def normaliser(self) -> normalizers.Normalizer:
        """Build the whole-text normaliser: character map, space trimming and dummy prefix."""
        steps = []
        if character_map := self._rules.get(_CHARACTER_MAP):
            steps.append(normalizers.Precompiled(character_map))
        if self._rules.get(_TRIM_SPACES, True):
            steps.append(
                normalizers.Replace(
                    Regex(rf"\A +|[ {WORD_START_MARKER}]+\z|(?<= ) +"), ""
                )
            )
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    def tokenizer(self) -> Tokenizer:
        """Build the pre-tokenizer, model and decoder for text that is already normalised."""
        # Pre-tokenized text has no spaces, so a space in these pieces' names stops input matching them.
        reserved_types = (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
        names = [
            f" {p.kind.name} {p.text}" if p.kind in reserved_types else p.text
            for p in self.pieces
        ]
        unk_id = [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)
        byte_fallback = bool(self._trainer.get(_BYTE_FALLBACK))
        steps = [pre_tokenizers.Metaspace(WORD_START_MARKER, "never", split=False)]
        if self._algorithm == _UNIGRAM:
            scored_vocab = [
                (name, piece.score) for name, piece in zip(names, self.pieces)
            ]
            model = models.Unigram(scored_vocab, unk_id, byte_fallback)
            if byte_fallback:
                steps.append(
                    pre_tokenizers.Split(
                        Regex(_BYTE_PIECE_PATTERN), "merged_with_previous"
                    )
                )
        else:
            vocab = {name: token_id for token_id, name in enumerate(names)}
            model = models.BPE(
                vocab,
                self._merges(),
                unk_token=names[unk_id],
                fuse_unk=True,
                byte_fallback=byte_fallback,
            )
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        user_tokens = [
            piece.text for piece in self.pieces if piece.kind == PieceType.USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(text, normalized=False) for text in user_tokens]
        )
        unknown_surface = self._trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode()
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(Regex(r"\A CONTROL [\s\S]*|\A UNUSED "), ""),
                decoders.Replace(names[unk_id], unknown_surface),
                decoders.Replace(WORD_START_MARKER, " "),
                decoders.ByteFallback(),
                decoders.Fuse(),
            ]
        )
        return tokenizer

    def _merges(self) -> list[tuple[str, str]]:
        """List every BPE merge of two pieces into a third, highest score first.

        SentencePiece breaks ties by leftmost position, so it keeps extending a piece it has already
        merged there. Preferring the longer left piece has the same effect.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        splits = [(text[:i], text[i:]) for text in scores for i in range(1, len(text))]
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        return sorted(
            merges, key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0]))
        )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                _FIXED_WIRE_TYPE_SIZES.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7
