"""Co-locate identical windows across a corpus for the substring deduplication operators.

Identical windows fall in segments with the same minimiser (see ``minimisers``), so each minimiser
bucket can be searched independently. Minimisers are counted before any text is shuffled, and
segments with a unique minimiser are filtered out.

A skewed (``crowded``) minimiser, such as one in licence boilerplate, is never sent to a single
task. Its segments are deduplicated by partial aggregation, then split again using longer
minimisers. The longest minimiser is the window itself, so splitting always terminates and no
matches are lost.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.llm import arrays, corpus
from cinetill.llm.arrays import Ragged
from cinetill.llm.minimisers import Segments, merge_ranges
from cinetill.plans.joins import lookup_join, union_all
from cinetill.plans.lineage import materialize, repartition_like, temporary_results

BUCKET_SIZE = 64

_KEY_SCHEMA = "struct<unnamed: boolean, doc_id: long, variant: long>"
_SEGMENTS_SCHEMA = (
    "array<struct<minimiser: long, begin: long, end: long, occurrences: long>>"
)

SegmentFn = Callable[[Ragged, int], Segments]
SearchFn = Callable[[Ragged, int], tuple[np.ndarray, np.ndarray]]


def with_repeated_spans(
    documents: DataFrame,
    cut: SegmentFn,
    search: SearchFn,
    lengths: Sequence[int],
    bucket_size: int,
) -> DataFrame:
    """Return each input ``row``, its ``text`` and the byte ``spans`` of its repeated windows."""
    return with_spans(
        documents, find_repeated_spans(documents, cut, search, lengths, bucket_size)
    )


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each input ``row`` and its ``text``, left-joined to ``spans`` on the row key."""
    keyed_rows = documents.select(corpus.row_key(), F.struct("*").alias("row"))
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    return (
        lookup_join(keyed_rows, spans, "key", "left")
        .withColumn("text", text)
        .drop("key")
    )


def find_repeated_spans(
    documents: DataFrame,
    cut: SegmentFn,
    search: SearchFn,
    lengths: Sequence[int],
    bucket_size: int,
) -> DataFrame:
    """Materialize the ``key`` and repeated byte ``spans`` of each row with repeated windows.

    ``cut(texts, length)`` returns segments, as byte ranges, for the given minimiser length.
    ``search(segments, length)`` takes complete buckets and returns the byte ranges of repeated
    windows. ``lengths`` must be ascending and end with the window length. Spans may overlap; see
    ``minimisers.spans_to_merged_ranges``.
    """
    texts = documents.select(
        corpus.row_key(),
        F.lit(0).cast("long").alias("offset"),
        corpus.text().cast("binary").alias("text"),
    )
    with temporary_results(documents.sparkSession) as persist_result:
        buckets, duplicate_spans = [], []
        for length in lengths:
            segments = _shared_segments(
                texts, partial(_segment_texts, cut, length), bucket_size
            )
            skewed_segments = segments.filter("crowded")
            texts = materialize(
                repartition_like(_deduplicate_segments(skewed_segments), segments)
            )
            candidates = segments.filter("not crowded").drop("crowded")
            if length == lengths[-1]:
                candidates = candidates.unionByName(texts.drop("copies"))
            buckets.append(candidates.withColumn("length", F.lit(length)))
            duplicate_spans.append(_duplicate_segment_spans(skewed_segments, texts))
            if texts.isEmpty():
                break
        matched_spans = arrays.map_groups(
            union_all(buckets),
            ["length", "minimiser"],
            partial(_search_buckets, search),
            f"key {_KEY_SCHEMA}, begin long, end long",
        )
        spans = F.collect_set(F.struct("begin", "end")).alias("spans")
        return corpus.store(
            union_all([matched_spans, *duplicate_spans]).groupBy("key").agg(spans),
            persist_result,
        )


def _shared_segments(
    texts: DataFrame, segment_fn: Callable[[pa.Array], pa.Array], bucket_size: int
) -> DataFrame:
    """Materialize segments whose minimiser occurs more than once, flagging skewed minimisers."""
    segments_col = arrays.map_texts(segment_fn, _SEGMENTS_SCHEMA, F.col("text"))
    segment_metadata = materialize(
        texts.select("key", "offset", segments_col.alias("cuts"))
    )
    segment_ranges = segment_metadata.select("key", "offset", F.inline("cuts"))
    shared_minimisers = (
        segment_ranges.groupBy("minimiser")
        .agg(
            F.sum("occurrences").alias("total"),
            (F.count("*") > bucket_size).alias("crowded"),
        )
        .filter("total > 1")
    )
    candidates = (
        lookup_join(segment_ranges, shared_minimisers, "minimiser")
        .groupBy("key", "offset")
        .agg(
            F.collect_set(F.struct("begin", "end", "minimiser", "crowded")).alias(
                "cuts"
            )
        )
    )
    candidates = corpus.store(
        repartition_like(
            candidates.withColumn("cuts", F.sort_array("cuts")), segment_metadata
        )
    )
    segments = lookup_join(texts, candidates, ["key", "offset"]).mapInArrow(
        _slice_texts,
        f"key {_KEY_SCHEMA}, offset long, minimiser long, crowded boolean, text binary",
    )
    return corpus.store(segments)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the first occurrence of each segment, with its occurrence count in ``copies``."""
    deduplicated = segments.groupBy("minimiser", "text").agg(
        F.min(F.struct("key", "offset")).alias("origin"), F.count("*").alias("copies")
    )
    return deduplicated.select("origin.*", "minimiser", "text", "copies")


def _duplicate_segment_spans(segments: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the full spans of duplicate segments, since all their windows are repeated."""
    spans = segments.selectExpr(
        "key", "offset as begin", "offset + length(text) as end"
    ).distinct()
    unique_segments = deduplicated.filter("copies = 1").selectExpr(
        "key", "offset as begin"
    )
    return spans.join(unique_segments, ["key", "begin"], "left_anti")


def _segment_texts(cut: SegmentFn, length: int, strings: pa.Array) -> pa.Array:
    texts = Ragged.of_texts(strings)
    segments = cut(texts, length)
    text_offsets = texts.bounds[texts.owners_of(segments.begins)]
    segment_structs = arrays.to_struct_array(
        minimiser=segments.minimisers,
        begin=segments.begins - text_offsets,
        end=segments.ends - text_offsets,
        occurrences=segments.occurrences,
    )
    return arrays.to_list_array(
        np.searchsorted(segments.begins, texts.bounds), segment_structs
    )


def _slice_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract segments in bounded chunks, since their total size can far exceed the input's."""
    for batch in filter(len, batches):
        texts = Ragged.of_texts(batch["text"])
        row_indices = np.repeat(
            np.arange(len(batch)), batch["cuts"].value_lengths().to_numpy()
        )
        begins, ends, minimisers, is_skewed = batch["cuts"].flatten().flatten()
        offsets = batch["offset"].to_numpy()[row_indices] + begins.to_numpy()
        begins, ends = (
            texts.bounds[row_indices] + bound.to_numpy() for bound in (begins, ends)
        )
        data, lengths = memoryview(texts.values), ends - begins
        for chunk in arrays.chunk_by_lengths(lengths, arrays.CHUNK_BYTES):
            spans = map(slice, begins[chunk].tolist(), ends[chunk].tolist())
            chunk_bytes = np.frombuffer(
                b"".join([data[span] for span in spans]), np.uint8
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices[chunk]),
                    "offset": offsets[chunk],
                    "minimiser": minimisers[chunk],
                    "crowded": is_skewed[chunk],
                    "text": Ragged.of_lengths(
                        chunk_bytes, lengths[chunk]
                    ).to_binaries(),
                }
            )
        pa.default_memory_pool().release_unused()


def _search_buckets(search: SearchFn, batch: pa.RecordBatch) -> pa.RecordBatch:
    lengths = batch["length"].to_numpy()
    span_batches = []
    for length in np.unique(lengths).tolist():
        group = batch.filter(lengths == length)
        segments = Ragged.of_texts(group["text"])
        begins, ends = merge_ranges(segments, *search(segments, length))
        row_indices = segments.owners_of(begins)
        shift = group["offset"].to_numpy()[row_indices] - segments.bounds[row_indices]
        spans = {
            "key": group["key"].take(row_indices),
            "begin": begins + shift,
            "end": ends + shift,
        }
        span_batches.append(pa.record_batch(spans))
    return pa.concat_batches(span_batches)
