"""Vectorized whitespace tokenization of text batches, with word and n-gram hashing."""

import numpy as np
import pyarrow as pa

from cinetill.llm.arrays import Ragged, concat_ranges

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class Words:
    """Byte offsets of words delimited by space, tab, line feed, vertical tab, form feed or CR.

    ``begins`` and ``ends`` are offsets into ``texts.values``; text ``i`` contains the words from
    ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, texts: Ragged):
        data = texts.values
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.bounds] = False
        self.texts = texts
        self.begins = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.begins, texts.bounds)
        self.counts = np.diff(self.bounds)

    def per_text(self, values: np.ndarray) -> Ragged:
        """Group per-word values by text."""
        return Ragged(values, self.bounds)

    def window_starts(self, length: int) -> Ragged:
        """Return, per text, the starting word index of each n-gram of ``length`` words."""
        counts = np.maximum(self.counts - length + 1, 0)
        return Ragged.of_lengths(
            concat_ranges(self.bounds[:-1], self.bounds[:-1] + counts), counts
        )

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as a binary array."""
        offsets = np.append(0, np.column_stack([self.begins, self.ends]))
        separators_and_words = Ragged(self.texts.values, offsets).to_binaries()
        return separators_and_words.take(2 * indices + 1)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words by their bytes; return the word ids and the vocabulary."""
        encoded = self.take(np.arange(len(self.begins))).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Hash every word to 64 bits, eight bytes at a time."""
        block_counts = (self.ends - self.begins + 7) >> 3
        block_offsets = 8 * concat_ranges(np.zeros_like(block_counts), block_counts)
        block_starts = np.repeat(self.begins, block_counts) + block_offsets
        remaining_bytes = (np.repeat(self.ends, block_counts) - block_starts).view(
            np.uint64
        )
        blocks = sliding_uint64_view(self.texts.values, "<")[block_starts] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        return np.add.reduceat(
            mix64(mix64(blocks) + remaining_bytes * _GOLDEN_GAMMA),
            np.cumsum(block_counts) - block_counts,
        )


def sliding_uint64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a zero-padded view with a uint64 at every byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit integers."""
    hashes = first * _GOLDEN_GAMMA
    hashes += second
    hashes ^= hashes >> 29
    hashes *= _MIX_1
    return hashes


def rolling_reduce(combine, values: np.ndarray, length: int) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by doubling; the final halves may overlap."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values
