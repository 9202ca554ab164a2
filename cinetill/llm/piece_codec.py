"""SentencePiece encoding and decoding with ``tokenizers``, verified against ``sentencepiece``.

The model is rebuilt from its broadcast bytes (see ``piece_model``) in each Python worker, so
executors need neither the model file nor a converted copy of it.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cinetill.llm import arrays, corpus
from cinetill.llm.arrays import Ragged
from cinetill.llm.piece_model import WORD_START_MARKER, PieceType, PieceModel
from cinetill.llm.tokenizing import (
    TOKEN_DTYPE,
    Encoder,
    WordCache,
    broadcast_cached_loader,
)

# Chunks are smaller than for encoding alone because the worker also decodes each one.
_CHUNK_BYTES = 3 << 20


class PieceCodec:
    """Encodes and decodes columns with a SentencePiece model, using ``threads`` threads per task."""

    def __init__(self, spark: SparkSession, model_path: str | Path, threads: int = 2):
        self._backend = broadcast_cached_loader(
            spark, model_path, partial(CodecBackend, threads=threads)
        )

    def encode(self, texts: Column) -> Column:
        """Encode each text as an array of token ids; a null or empty text yields an empty array."""
        get_backend = self._backend
        return arrays.map_texts(
            lambda strings: _id_lists(get_backend().encode(strings)),
            "array<int>",
            F.coalesce(texts, F.lit("")),
            size=_CHUNK_BYTES,
        )

    def decode(self, ids: Column) -> Column:
        """Decode arrays of token ids; null arrays, null ids and control pieces produce no text."""
        get_backend = self._backend

        def decode(id_lists: pa.Array) -> pa.Array:
            values = id_lists.flatten().to_numpy().astype(TOKEN_DTYPE)
            return get_backend().decode(
                Ragged.of_lengths(values, id_lists.value_lengths())
            )

        non_null_ids = F.coalesce(F.array_compact(ids), F.array()).cast("array<int>")
        return F.arrow_udf(decode, "string")(non_null_ids)

    def verified(self, documents: DataFrame) -> DataFrame:
        """Encode documents and check each for a lossless round trip and ``sentencepiece`` parity.

        Returns ``doc_id, n_tokens, ids, round_trip, parity`` for every input row, including
        duplicates. ``round_trip`` is true if the ids decode to the input text, which fails only if
        the model normalises it or it contains the word-start marker. ``parity`` is true if the
        ``sentencepiece`` library produces the same ids. A null or empty text has no ids.
        """
        get_backend = self._backend

        def verify_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                for chunk in arrays.chunk_by_bytes(batch["text"], _CHUNK_BYTES):
                    results = get_backend().verified(batch["text"][chunk])
                    yield results.add_column(0, "doc_id", batch["doc_id"][chunk])
                    pa.default_memory_pool().release_unused()

        return documents.select(
            corpus.doc_id(), corpus.text().alias("text")
        ).mapInArrow(
            verify_batches,
            "doc_id long, n_tokens long, ids array<int>, round_trip boolean, parity boolean",
        )


class CodecBackend:
    """Encodes and decodes a task's Arrow arrays with the rebuilt model."""

    def __init__(self, file: bytes, threads: int = 1):
        self._model = model = PieceModel(file)
        self._normaliser = model.normaliser()
        self._tokenizer = model.tokenizer()
        self._encoder = Encoder(self._tokenizer, model.splits_words, threads)
        self._decoder = WordCache(self._decode_words)
        self._starts_word = np.array(
            [piece.text.startswith(WORD_START_MARKER) for piece in model.pieces]
        )
        self._is_byte = np.array(
            [piece.kind == PieceType.BYTE for piece in model.pieces]
        )
        self._is_visible = np.array(
            [piece.kind != PieceType.CONTROL for piece in model.pieces]
        )
        self._original = SentencePieceProcessor(model_proto=file)

    def encode(self, strings: pa.Array) -> Ragged:
        normalised = map(self._normaliser.normalize_str, strings.to_pylist())
        return self._encoder(pa.array(normalised, pa.string()))

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode piece by piece, then strip the leading space added by the dummy prefix.

        Only byte pieces depend on their neighbours, so consecutive byte pieces are decoded together.
        """
        is_byte = self._is_byte[ids.values]
        split_points = np.flatnonzero(~(is_byte[:-1] & is_byte[1:])) + 1
        texts = self._decoder(ids, split_points).to_binaries()
        if self._model.dummy_prefix:
            visible_indices = np.append(
                np.flatnonzero(self._is_visible[ids.values]), len(ids.values)
            )
            first_visible = visible_indices[
                np.searchsorted(visible_indices, ids.bounds[:-1])
            ]
            has_prefix = np.append(self._starts_word[ids.values], False)[first_visible]
            texts = pc.if_else(
                has_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts
            )
        return texts.view(pa.string())

    def verified(self, strings: pa.Array) -> pa.RecordBatch:
        ids = self.encode(strings)
        return pa.record_batch(
            {
                "n_tokens": ids.lengths,
                "ids": _id_lists(ids),
                "round_trip": pc.equal(self.decode(ids), strings),
                "parity": pc.equal(ids.to_binaries(), self._original_ids(strings)),
            }
        )

    def _original_ids(self, strings: pa.Array) -> pa.Array:
        """Encode each full text with ``sentencepiece``, as a reference independent of ``encode``."""
        ids = map(self._original.encode, strings.to_pylist())
        return pa.array(
            [np.array(text_ids, TOKEN_DTYPE).tobytes() for text_ids in ids], pa.binary()
        )

    def _decode_words(self, words: pa.Array) -> pa.Array:
        ids = [word.tolist() for word in Ragged.of_texts(words).view(TOKEN_DTYPE)]
        return pa.array(
            self._tokenizer.decode_batch(ids, skip_special_tokens=False), pa.binary()
        )


def _id_lists(ids: Ragged) -> pa.Array:
    return Ragged(ids.values.view(np.int32), ids.bounds).to_lists()
