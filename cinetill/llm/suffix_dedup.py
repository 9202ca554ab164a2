"""Exact substring deduplication using suffix arrays built with deep-shallow sorting.

A suffix array over the whole corpus takes eight bytes per byte of text. Equal strings have their
minimiser at the same offset, so only suffixes that start at a minimiser need sorting, and suffixes
with different minimisers never need comparing. Spark partitions this sparse array into buckets
(see ``repeats``). Each bucket sorts its suffixes and the reversed text preceding them; a pair is a
duplicate if its common prefix lengths in the two arrays add up to at least the minimum length.
"""

from collections.abc import Mapping
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.llm import arrays, corpus, minimisers, repeats
from cinetill.llm.arrays import Ragged
from cinetill.llm.deep_shallow import suffix_array

# Minimum length for a repeat to count as a copied passage: 50 words of three letters plus a space.
# Prose averages five to seven bytes per word, so a 50-word passage exceeds this threshold.
MIN_REPEAT_BYTES = 200

_RESULT_SCHEMA = """
    n_bytes long, n_removed long, spans array<struct<begin: long, end: long>>, kept_bytes binary
"""


def remove_repeated_bytes(
    documents: DataFrame, min_length: int = 400, bucket_size: int = repeats.BUCKET_SIZE
) -> DataFrame:
    """Remove every UTF-8 byte that is part of a duplicated substring of ``min_length`` bytes.

    Returns ``doc_id, n_bytes, n_removed, spans, kept_bytes`` for every input row, where ``spans``
    are the maximal removed ranges. Matches may overlap but never cross document boundaries. All
    occurrences are removed, so no tie-breaking is needed, and duplicate rows match each other.
    Null text is treated as empty. ``bucket_size`` limits how many segments are sorted together
    and does not affect the result.
    """
    results_df = compare_min_lengths(documents, {"result": min_length}, bucket_size)
    return results_df.select("doc_id", "result.*")


def compare_min_lengths(
    documents: DataFrame,
    min_lengths: Mapping[str, int],
    bucket_size: int = repeats.BUCKET_SIZE,
) -> DataFrame:
    """Compare the results of ``remove_repeated_bytes`` for several minimum lengths.

    Returns ``doc_id`` and one result struct column per key of ``min_lengths``. Each length is
    evaluated on the original input, and all spans are attached to the texts in a single join.
    """
    texts_df = documents.select(corpus.doc_id(), "text")
    span_dfs = (
        _find_byte_spans(texts_df, length, bucket_size).withColumnRenamed(
            "spans", f"spans_{length}"
        )
        for length in sorted(set(min_lengths.values()))
    )
    with_spans_df = repeats.with_spans(
        texts_df, reduce(lambda acc, df: acc.join(df, "key", "full"), span_dfs)
    )
    result_cols = (
        arrays.map_texts(
            _remove_bytes, _RESULT_SCHEMA, F.col("text"), F.col(f"spans_{n}")
        ).alias(name)
        for name, n in min_lengths.items()
    )
    return with_spans_df.select("row.doc_id", *result_cols)


def trim_repeated_bytes(
    documents: DataFrame, min_length: int = 400, bucket_size: int = repeats.BUCKET_SIZE
) -> DataFrame:
    """Return all rows and columns, with ``text`` deduplicated as in ``remove_repeated_bytes``.

    Partially removed characters are dropped entirely, so the text remains valid UTF-8. Null text
    stays null, and fully duplicated text becomes an empty string.
    """
    trimmed_text = arrays.map_texts(
        _remove_chars, "string", F.col("text"), F.col("spans")
    )
    text = F.when(F.col("row.text").isNotNull(), trimmed_text)
    with_spans_df = repeats.with_spans(
        documents, _find_byte_spans(documents, min_length, bucket_size)
    )
    return with_spans_df.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")


def _find_byte_spans(
    documents: DataFrame, min_length: int, bucket_size: int
) -> DataFrame:
    if min_length < 1:
        raise ValueError("A repeat needs at least one byte.")
    minimiser_lengths = sorted(
        {max(min_length // 6, 1), min_length - min_length // 25, min_length}
    )
    return repeats.find_repeated_spans(
        documents,
        lambda texts, length: minimisers.find_segments(texts, min_length, length),
        partial(_find_repeated_ranges, min_length),
        minimiser_lengths,
        bucket_size,
    )


def _find_repeated_ranges(
    min_length: int, segments: Ragged, minimiser_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the ranges around minimisers covered by a repeat of at least ``min_length`` bytes.

    Suffixes that share a prefix form a longest common prefix (LCP) interval of the suffix array.
    Within an interval, a suffix's best match is its neighbour in the suffix array of the reversed
    text. Each iteration processes all intervals at one nesting level and defers those with longer
    common prefixes to the next.
    """
    data, size = segments.values, len(segments.values)
    positions = minimisers.find_minimiser_runs(segments, min_length, minimiser_length)[
        2
    ]
    rows = segments.owners_of(positions)
    order, lcp = suffix_array(
        data, positions, np.minimum(positions + min_length, segments.bounds[rows + 1])
    )
    rev_order, rev_lcp = suffix_array(
        data[::-1],
        size - positions,
        size - np.maximum(positions - min_length, segments.bounds[rows]),
    )
    rev_ranks = np.argsort(rev_order)[order]
    rev_lcp_min = _RangeMinQuery(rev_lcp)

    left_extent, right_extent = np.zeros((2, len(positions)), np.int64)
    lcp_indices = np.flatnonzero(lcp >= minimiser_length)
    while lcp_indices.size:
        is_start = np.diff(lcp_indices, prepend=-1) > 1
        interval_ids = np.cumsum(is_start) - 1
        depths = np.minimum.reduceat(lcp[lcp_indices], np.flatnonzero(is_start))
        sort_keys = np.append(interval_ids, interval_ids[is_start]) * len(positions)
        sort_keys += rev_ranks[np.append(lcp_indices, lcp_indices[is_start] - 1)]
        sorted_ids, ranks = np.divmod(np.sort(sort_keys), len(positions))
        pairs = np.flatnonzero(sorted_ids[1:] == sorted_ids[:-1])
        left_len = rev_lcp_min(ranks[pairs] + 1, ranks[pairs + 1] + 1)
        right_len = depths[sorted_ids[pairs]]
        is_match = left_len + right_len >= min_length
        for side in (pairs, pairs + 1):
            matched = rev_order[ranks[side[is_match]]]
            left_extent[matched] = np.maximum(left_extent[matched], left_len[is_match])
            right_extent[matched] = right_len[is_match]
        lcp_indices = lcp_indices[lcp[lcp_indices] > depths[interval_ids]]
    return (positions - left_extent)[right_extent > 0], (positions + right_extent)[
        right_extent > 0
    ]


class _RangeMinQuery:
    """Sparse table for vectorized range minimum queries, ``min(values[begin:end])``."""

    def __init__(self, values: np.ndarray):
        levels = [values]
        for level in range(len(values).bit_length() - 1):
            levels.append(np.minimum(levels[-1], np.roll(levels[-1], -(1 << level))))
        self._levels = np.stack(levels)

    def __call__(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        level = np.log2(ends - begins).astype(np.int64)
        return np.minimum(
            self._levels[level, begins], self._levels[level, ends - (1 << level)]
        )


def _remove_bytes(strings: pa.Array, spans: pa.Array) -> pa.Array:
    pa.default_memory_pool().release_unused()
    texts = Ragged.of_texts(strings)
    begins, ends = minimisers.spans_to_merged_ranges(texts, spans)
    trimmed = _remove_ranges(texts, begins, ends)
    return arrays.to_struct_array(
        n_bytes=texts.lengths,
        n_removed=texts.lengths - trimmed.lengths,
        spans=minimisers.ranges_to_span_lists(texts, begins, ends),
        kept_bytes=trimmed.to_binaries(),
    )


def _remove_chars(strings: pa.Array, spans: pa.Array) -> pa.Array:
    """Expand spans to UTF-8 character boundaries (up to three continuation bytes) and remove them."""
    texts = Ragged.of_texts(strings)
    begins, ends = minimisers.spans_to_merged_ranges(texts, spans)
    is_continuation = np.append(texts.values & 0xC0 == 0x80, False)
    for _ in range(3):
        begins = begins - is_continuation[begins]
        ends = ends + is_continuation[ends]
    trimmed = _remove_ranges(texts, *minimisers.merge_ranges(texts, begins, ends))
    return trimmed.to_binaries().view(pa.string())


def _remove_ranges(texts: Ragged, begins: np.ndarray, ends: np.ndarray) -> Ragged:
    run_lengths = np.diff(
        np.column_stack([begins, ends]).ravel(), prepend=0, append=texts.bounds[-1]
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    removed_counts = Ragged(ends - begins, np.searchsorted(begins, texts.bounds)).sums()
    return Ragged.of_lengths(texts.values[keep_mask], texts.lengths - removed_counts)
