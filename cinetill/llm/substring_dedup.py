"""Remove repeated word windows using super-k-mer partitioning.

Consecutive windows that share a minimiser are shuffled to its bucket as one packed string (see
``repeats``). Within each bucket, the windows are unpacked and sorted to get exact counts. The
approach follows genomic k-mer counters (Li et al., 2013; Deorowicz et al., 2015).
"""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.llm import arrays, corpus, minimisers, repeats
from cinetill.llm.arrays import Ragged
from cinetill.llm.words import Words

_RESULT_SCHEMA = """
    n_words long, n_removed long, spans array<struct<begin: long, end: long>>, kept_text string
"""


def remove_repeated_windows(
    documents: DataFrame, window: int = 35, bucket_size: int = repeats.BUCKET_SIZE
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Returns ``doc_id, n_words, n_removed, spans, kept_text`` for every input row. ``spans`` holds
    the removed word ranges and ``kept_text`` the remaining words, joined by single spaces.
    All occurrences are removed, including repeats within a document and across duplicate rows, so
    no tie-breaking is needed. A null or empty text has no words, and a text shorter than the window
    keeps all its words. ``bucket_size`` limits the number of segments searched together and does
    not affect the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    documents_with_spans = repeats.with_repeated_spans(
        documents.select(
            corpus.doc_id(), corpus.collapse_whitespace(corpus.text()).alias("text")
        ),
        partial(_super_kmers, window),
        partial(_find_repeated_windows, window),
        sorted({max(window // 4, 1), window}),
        bucket_size,
    )
    result = arrays.map_texts(
        _remove_words, _RESULT_SCHEMA, F.col("text"), F.col("spans")
    )
    return documents_with_spans.select("row.doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )


def _super_kmers(window: int, texts: Ragged, length: int) -> minimisers.Segments:
    words = Words(texts)
    segments = minimisers.find_segments(words.per_text(words.hashes()), window, length)
    return replace(
        segments,
        begins=words.begins[segments.begins],
        ends=words.ends[segments.ends - 1],
    )


def _find_repeated_windows(
    window: int, segments: Ragged, _: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find byte ranges of duplicate windows by sorting on word ids and comparing adjacent ones."""
    words = Words(segments)
    starts = words.window_starts(window).values
    word_ids = sliding_window_view(words.numbered()[0], window)[starts]
    windows = word_ids.view(f"S{window * word_ids.itemsize}").ravel()
    order = np.argsort(windows, kind="stable")
    is_group_start = arrays.changes(windows[order])
    duplicate_starts = starts[order[~(is_group_start & np.roll(is_group_start, -1))]]
    return words.begins[duplicate_starts], words.ends[duplicate_starts + window - 1]


def _remove_words(strings: pa.Array, spans: pa.Array) -> pa.Array:
    texts = Ragged.of_texts(strings)
    words = Words(texts)
    word_indices = words.per_text(np.arange(len(words.begins)))
    removed_ranges = np.searchsorted(
        words.begins, minimisers.spans_to_merged_ranges(texts, spans)
    )
    begins, ends = minimisers.merge_ranges(word_indices, *removed_ranges)
    kept_indices = np.delete(word_indices.values, arrays.concat_ranges(begins, ends))
    bounds = np.searchsorted(kept_indices, words.bounds)
    kept_text = pc.binary_join(
        arrays.to_list_array(bounds, words.take(kept_indices)), b" "
    )
    return arrays.to_struct_array(
        n_words=words.counts,
        n_removed=words.counts - np.diff(bounds),
        spans=minimisers.ranges_to_span_lists(word_indices, begins, ends),
        kept_text=kept_text.view(pa.string()),
    )
