"""Exact term counts per language and source, computed by sorting packed terms.

Within each chunk of texts, terms are bucketed by length. Terms of up to 8 or 16 bytes are packed
into one or two 64-bit words and radix-sorted; longer terms are padded to the bucket width and sorted
as bytes. Runs of equal terms are then counted. Terms are never hashed or converted to Python
objects, and Spark only aggregates one row per chunk, group and distinct term.
"""

from collections.abc import Iterable, Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.llm import arrays, corpus
from cinetill.llm.arrays import Ragged
from cinetill.llm.words import Words, sliding_uint64_view

GROUP_KEY = ("lang", "source")

_CHUNK_BYTES = 16 << 20
_PACKED_BYTES = 16

# Translation table: lowercases A-Z, keeps a-z and non-ASCII bytes, and maps the rest to spaces.
_TERM_BYTES = bytes(
    b if b > 0x7F or chr(b) in ascii_letters else 0x20 for b in range(256)
).lower()


def group_columns() -> list[Column]:
    """Return the language and source columns, with nulls replaced by empty strings."""
    return [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in GROUP_KEY
    ]


def count_terms(documents: DataFrame) -> DataFrame:
    """Compute term (``uses``) and document (``documents``) frequency per ``lang, source, term``.

    A term is a maximal run of ASCII letters and non-ASCII characters, with no length limit. Only
    A-Z is lowercased. Nulls are treated as empty, and duplicate rows count as separate documents.
    """
    partial_counts_df = documents.select(
        *group_columns(), corpus.text().alias("text")
    ).mapInArrow(
        _count_batches,
        "lang string, source string, term string, uses long, documents long",
    )
    totals = (F.sum(name).alias(name) for name in ("uses", "documents"))
    return partial_counts_df.groupBy(*GROUP_KEY, "term").agg(*totals)


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        batch = batch.sort_by([(name, "ascending") for name in GROUP_KEY])
        for chunk in arrays.chunk_by_bytes(batch["text"], _CHUNK_BYTES):
            yield from _count_chunk(batch[chunk])


def _count_chunk(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Count the terms in a batch sorted by group key, one width bucket at a time.

    The sorts are stable, so each term's occurrences stay ordered by group, and by document within
    each group.
    """
    texts = Ragged.of_texts(batch["text"])
    normalized = np.frombuffer(texts.values.tobytes().translate(_TERM_BYTES), np.uint8)
    terms = Words(Ragged(normalized, texts.bounds))
    term_to_doc = np.repeat(np.arange(len(batch), dtype=np.int32), terms.counts)
    codes = (batch[name].dictionary_encode().indices.to_numpy() for name in GROUP_KEY)
    group_ids = np.cumsum(arrays.changes(*codes), dtype=np.int32)

    for width, term_indices in _bucket_by_width(terms.ends - terms.begins):
        sort = _sort_packed if width <= _PACKED_BYTES else _sort_padded
        order, keys = sort(
            normalized, terms.begins[term_indices], terms.ends[term_indices], width
        )
        doc_indices = term_to_doc[term_indices[order]]
        is_run_start = arrays.changes(*keys, group_ids[doc_indices])
        run_starts = np.flatnonzero(is_run_start)
        is_first_in_doc = is_run_start | arrays.changes(doc_indices)
        yield pa.record_batch(
            {name: batch[name].take(doc_indices[run_starts]) for name in GROUP_KEY}
            | {
                "term": terms.take(term_indices[order[run_starts]]).view(pa.string()),
                "uses": np.diff(run_starts, append=len(order)),
                "documents": np.add.reduceat(
                    is_first_in_doc, run_starts, dtype=np.int64
                ),
            }
        )


def _bucket_by_width(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the width (8, 16, 32, ...) and term indices of each non-empty length bucket."""
    remaining, width = np.arange(len(lengths)), 8
    while remaining.size:
        fits = lengths[remaining] <= width
        if fits.any():
            yield width, remaining[fits]
        remaining, width = remaining[~fits], 2 * width


def _sort_packed(
    data: np.ndarray, begins: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Pack terms into 64-bit words and sort them with an LSD radix sort on 16-bit digits.

    Terms contain no zero bytes, so shifting out the bytes past a term's end cannot cause collisions.
    """
    uint64_view = sliding_uint64_view(data, ">")
    words = []
    for offset in range(0, width, 8):
        excess_bytes = 8 - np.minimum(ends - begins - offset, 8)
        words.append(
            (uint64_view[begins + offset] >> (8 * excess_bytes).view(np.uint64)).astype(
                "<u8"
            )
        )
    order = np.arange(len(begins))
    for word in reversed(words):
        for digits in word.view("<u2").reshape(-1, 4).T:
            # For 16-bit integers, NumPy's stable sort is itself a byte-wise counting sort.
            order = order[
                np.argsort(np.ascontiguousarray(digits)[order], kind="stable")
            ]
    return order, [word[order] for word in words]


def _sort_padded(
    data: np.ndarray, begins: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    padded = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        begins
    ]
    padded[np.arange(width) >= (ends - begins)[:, None]] = 0
    strings = padded.view(f"S{width}").ravel()
    order = np.argsort(strings, kind="stable")
    return order, [strings[order]]
