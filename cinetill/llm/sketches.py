"""Shingle sets, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch hashes each MinHash sample to one bit and stores only the parity. Samples shared by
two documents cancel in the XOR of their sketches, so its popcount reflects only the samples that
differ. At high similarity, a 128-byte sketch is nearly as precise as 2,048 bytes of samples.
"""

import math
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from cinetill.llm import arrays
from cinetill.llm.arrays import Ragged
from cinetill.llm.words import Words, chain, mix64, rolling_reduce

NUM_PERMUTATIONS = 512
SKETCH_BITS = 1024
NUM_BANDS = 64
FULL_SKETCH_BITS = 4096
SIGNATURE_SCHEMA = "n_shingles long, digest binary, sketch binary, bands array<long>"

# Tolerances for a pair exactly at the threshold: the maximum probability of sharing no band, and
# the number of standard deviations by which its sketch distance may exceed the expected value.
_LSH_FALSE_NEGATIVE_RATE = 1e-5
_MARGIN_STDDEVS = 4.5


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold, in ``percent``, over shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and odd sketches a similarity of 50% or more."
            )

    @property
    def samples_per_band(self) -> int:
        """The largest band size that meets the target false negative rate at the threshold."""
        sizes = range(1, NUM_PERMUTATIONS // NUM_BANDS + 1)
        return max(
            n
            for n in sizes
            if (1 - (self.percent / 100) ** n) ** NUM_BANDS <= _LSH_FALSE_NEGATIVE_RATE
        )

    @property
    def least_estimate(self) -> float:
        """The lowest plausible similarity estimate for a pair at the threshold."""
        threshold = self.percent / 100
        n_differing = 2 * NUM_PERMUTATIONS * (1 - threshold)
        decay = math.exp(-2 * n_differing / SKETCH_BITS)
        variance = SKETCH_BITS / 4 * (1 - decay**2) + decay**2 * n_differing * (
            2 * threshold - 1
        )
        return _estimate_jaccard(
            SKETCH_BITS / 2 * (1 - decay) + _MARGIN_STDDEVS * math.sqrt(variance)
        )

    @property
    def sure_estimate(self) -> float:
        """The minimum estimate at which a pair meets the threshold with high confidence."""
        return self.percent / 100 + (self.percent / 100 - self.least_estimate) * 2 / 3

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_shared = np.count_nonzero(
            left[np.searchsorted(left, right) % len(left)] == right
        )
        return 100 * n_shared >= self.percent * (len(left) + len(right) - n_shared)

    def shingle_sets(self, strings: pa.Array) -> Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes, ignoring ASCII case.

        A text shorter than the shingle size yields a single shingle, or none if it has no words.
        """
        texts = Ragged.of_texts(strings)
        size = self.shingle_words
        words = Words(
            Ragged(
                np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.bounds
            )
        )
        padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, size), 0)
        starts = np.cumsum(padded_lengths) - padded_lengths
        counts = np.maximum(padded_lengths - size + 1, 0)
        padded = np.zeros(padded_lengths.sum(), np.uint64)
        padded[arrays.concat_ranges(starts, starts + words.counts)] = words.hashes()
        hashes = rolling_reduce(chain, padded, size)[
            arrays.concat_ranges(starts, starts + counts)
        ]
        return arrays.distinct(Ragged.of_lengths(hashes, counts))

    def shingle_lists(self, strings: pa.Array) -> pa.Array:
        """Return ``shingle_sets`` as lists of longs."""
        sets = self.shingle_sets(strings)
        return Ragged(sets.values.view(np.int64), sets.bounds).to_lists()

    def full_sketches(self, strings: pa.Array) -> pa.Array:
        """Build an odd sketch of each text's full, unsampled shingle set; see ``may_hold``."""
        sets = self.shingle_sets(strings)
        sketches = _odd_sketches(
            Ragged(mix64(sets.values), sets.bounds), FULL_SKETCH_BITS
        )
        return Ragged.of_matrix(sketches).to_binaries()

    def may_hold(
        self, left: np.ndarray, right: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the full-sketch pairs that could meet the threshold.

        There are no false negatives: the Hamming distance between two sketches is a lower bound on
        the size of the symmetric difference of their shingle sets.
        """
        distances = np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)
        return 100 * (size_sums - distances) >= self.percent * (size_sums + distances)

    def signatures(self, strings: pa.Array) -> pa.Array:
        """Return a ``SIGNATURE_SCHEMA`` struct per text; equal shingle sets have equal digests."""
        sets = self.shingle_sets(strings)
        samples = _minhash_samples(sets)
        banded = samples[:, : NUM_BANDS * self.samples_per_band].reshape(
            len(sets), NUM_BANDS, -1
        )
        return arrays.to_struct_array(
            n_shingles=sets.lengths,
            digest=pa.array(
                [blake2b(shingles, digest_size=16).digest() for shingles in sets]
            ),
            sketch=Ragged.of_matrix(
                _odd_sketches(Ragged.of_matrix(samples))
            ).to_binaries(),
            bands=Ragged.of_matrix(banded.sum(axis=2).view(np.int64)).to_lists(),
        )


def as_matrix(sketches: pa.Array, n_bits: int = SKETCH_BITS) -> np.ndarray:
    """View stored sketches as rows of 64-bit words."""
    return Ragged.of_texts(sketches).values.view(np.uint64).reshape(-1, n_bits // 64)


def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity of each pair of sketches from their Hamming distance."""
    return _estimate_jaccard(np.bitwise_count(left ^ right).sum(axis=1))


def _estimate_jaccard(hamming_distance: np.ndarray | float) -> np.ndarray | float:
    parity_bias = np.maximum(1 - 2 * hamming_distance / SKETCH_BITS, 1 / SKETCH_BITS)
    return 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias)


def _minhash_samples(sets: Ragged) -> np.ndarray:
    """Return each set's minimum under every permutation, hashed with the permutation id."""
    permutation_ids = np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)
    keys = (sets.values >> 32).astype(np.uint32) | 1
    non_empty = sets.lengths > 0
    starts = sets.bounds[:-1][non_empty]
    permuted = np.empty_like(keys)
    minima = np.zeros((NUM_PERMUTATIONS, len(sets)), np.uint64)
    for row, multiplier in zip(minima, mix64(permutation_ids).astype(np.uint32) | 1):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(keys, multiplier, out=permuted), starts
        )
    return mix64(np.ascontiguousarray(minima.T) | permutation_ids << 32)


def _odd_sketches(hashes: Ragged, n_bits: int = SKETCH_BITS) -> np.ndarray:
    """Flip one bit per hash and return each row's sketch as 64-bit words."""
    sketches = np.zeros((len(hashes), n_bits // 64), np.uint64)
    word_indices = n_bits // 64 * hashes.owners() + (hashes.values % n_bits >> 6).view(
        np.int64
    )
    np.bitwise_xor.at(
        sketches.ravel(), word_indices, np.uint64(1) << (hashes.values & 63)
    )
    return sketches
