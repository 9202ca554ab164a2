"""Tokenization with the ``tokenizers`` library, run once per distinct word instead of per text.

Tokenizers never merge across the space that starts a word, so a text's token ids are the
concatenation of its words' ids. Most words in a batch have been seen before and are served from a
cache instead of being re-encoded.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cinetill.llm import arrays
from cinetill.llm.arrays import Ragged

TOKEN_DTYPE = np.dtype("<u4")
CHUNK_BYTES = 4 << 20

_MEMO_BYTES = 16 << 20
# Overhead per cache entry: two offsets and a usage count.
_ENTRY_BYTES = 12
_WORDS_PER_CALL = 8192
_WORDS_PER_INPUT = 256

# A whitespace byte is isolated unless a neighbour might also be whitespace: ASCII whitespace, the
# last byte of a preceding Unicode space or SentencePiece marker, or the first byte of a following one.
_ASCII_SPACES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f "
_UNICODE_SPACE_LAST_BYTES = bytes(range(0x80, 0x8B)) + b"\x9f\xa0\xa8\xa9\xaf"
_SAFE_BEFORE = ~np.isin(np.arange(256), list(_ASCII_SPACES + _UNICODE_SPACE_LAST_BYTES))
_SAFE_AFTER = ~np.isin(np.arange(256), list(_ASCII_SPACES + b"\xc2\xe1\xe2\xe3"))
# UTF-8 lead byte of the accented Latin-1 letters, none of which is whitespace.
_LATIN_LEAD_BYTE = 0xC3
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))

_PROBE_TEXT = "It's one of the  best, in the end : 1 000 2.5\n e.g.\nand « New-York » ... ( été ) 東 京 "


class WordCache:
    """Applies a byte-string function to each word, caching the results for frequent words."""

    def __init__(self, translate: Callable[[pa.Array], pa.Array]):
        self._translate = translate
        self._words = self._results = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def __call__(self, rows: Ragged, split_points: np.ndarray) -> Ragged:
        """Split rows into words at ``split_points`` and concatenate the word results per row."""
        is_boundary = np.zeros(len(rows.values) + 1, bool)
        is_boundary[split_points] = is_boundary[rows.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Ragged(rows.values, boundaries).to_binaries().dictionary_encode()
        results = Ragged.of_texts(self._look_up(words.dictionary).take(words.indices))
        return Ragged(
            results.values, results.bounds[np.searchsorted(boundaries, rows.bounds)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._results.nbytes + self._uses.nbytes > _MEMO_BYTES:
            self._forget_rare_words()
        matches = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        if (misses := np.flatnonzero(cache_indices < 0)).size:
            uncached = words.take(misses)
            offsets = range(0, len(misses), _WORDS_PER_CALL)
            results = [
                self._translate(uncached.slice(offset, _WORDS_PER_CALL))
                for offset in offsets
            ]
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, uncached])
            self._results = pa.concat_arrays([self._results, *results])
            self._uses = np.append(self._uses, np.zeros(len(misses), np.int32))
        self._uses[cache_indices] += 1
        return self._results.take(cache_indices)

    def _forget_rare_words(self) -> None:
        """Evict the least used words down to half capacity. Halve counts so stale words age out."""
        sizes = pc.add(
            pc.binary_length(self._words), pc.binary_length(self._results)
        ).to_numpy()
        ranked = np.argsort(-self._uses, kind="stable")
        keep_indices = ranked[
            : np.searchsorted(np.cumsum(sizes[ranked] + _ENTRY_BYTES), _MEMO_BYTES // 2)
        ]
        self._words, self._results = self._words.take(keep_indices), self._results.take(
            keep_indices
        )
        self._uses = self._uses[keep_indices] // 2


class Encoder:
    """Produces the same ids as running ``tokenizer`` on full texts, without adding special tokens.

    Special token strings are encoded as plain text, so documents cannot inject them. Texts are not
    split if ``by_word`` is false or a probe shows that tokenization depends on adjacent words.
    """

    def __init__(self, tokenizer: Tokenizer, by_word: bool = True, threads: int = 1):
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # The library sizes its thread pool once per process and uses all cores by default.
        os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        self._tokenizer, self._memo, self._by_word = (
            tokenizer,
            WordCache(self._encode),
            by_word,
        )
        expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_word &= self(pa.array([_PROBE_TEXT])).values.tolist() == expected_ids

    def __call__(self, strings: pa.Array) -> Ragged:
        texts = Ragged.of_texts(strings)
        return self._memo(
            texts, word_starts(texts) if self._by_word else texts.bounds
        ).view(TOKEN_DTYPE)

    def _encode(self, words: pa.Array) -> pa.Array:
        strings = words.view(pa.string()).to_numpy(zero_copy_only=False)
        word_batches = list(batched(strings, _WORDS_PER_INPUT))
        encodings = self._tokenizer.encode_batch(
            word_batches, is_pretokenized=True, add_special_tokens=False
        )
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_DTYPE
        )
        counts = [
            np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
            )
            for encoding, word_batch in zip(encodings, word_batches)
        ]
        return Ragged.of_lengths(token_ids, np.concatenate(counts)).to_binaries()


def find_tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def broadcast_cached_loader[T](
    spark: SparkSession, path: str | Path, build: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a vocabulary file and return a loader that lazily calls ``build`` on its bytes.

    The result is cached on the broadcast value, so a job's tasks share it within each Python
    worker, and it is released when the worker drops the broadcast.
    """
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def load() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["file"])
        return cache["built"]

    return load


def make_document_encoder(
    spark: SparkSession, tokenizer_path: str | Path, end_id: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[tuple[pa.Array, Ragged]]]:
    """Create a task function that encodes document batches as ``(doc_ids, token_ids)`` chunks.

    ``end_id`` is appended to each document's tokens.
    """
    get_encoder = broadcast_cached_loader(
        spark,
        tokenizer_path,
        lambda file_bytes: Encoder(Tokenizer.from_buffer(file_bytes)),
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Ragged]]:
        for batch in filter(len, batches):
            for chunk in arrays.chunk_by_bytes(batch["text"], CHUNK_BYTES):
                token_ids = get_encoder()(batch["text"][chunk])
                terminated_ids = np.insert(
                    token_ids.values, token_ids.bounds[1:], end_id
                )
                yield batch["doc_id"][chunk], Ragged.of_lengths(
                    terminated_ids, token_ids.lengths + 1
                )
                pa.default_memory_pool().release_unused()

    return encode


def word_starts(texts: Ragged) -> np.ndarray:
    """Find the byte offsets where texts can be split without changing their tokenization.

    Splits are safe before an isolated space, after an isolated line feed, and between an ASCII
    letter and whitespace or punctuation in the range ``!`` to ``/``.
    """
    data = texts.values
    is_inner_delimiter = np.append(data < ord("0"), False)
    is_inner_delimiter[texts.bounds] = is_inner_delimiter[texts.bounds - 1] = False
    positions = np.flatnonzero(is_inner_delimiter)
    prev_bytes = data[positions - 1]
    delimiters = data[positions]
    follows_latin = data[np.maximum(positions - 2, 0)] == _LATIN_LEAD_BYTE
    is_isolated = (_SAFE_BEFORE[prev_bytes] | follows_latin) & _SAFE_AFTER[
        data[positions + 1]
    ]
    is_word_start = (is_isolated & (delimiters == ord(" "))) | _IS_LETTER[prev_bytes]
    return np.append(
        positions[is_word_start], positions[is_isolated & (delimiters == ord("\n"))] + 1
    )
