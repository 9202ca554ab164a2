"""Pack tokenized documents into bounded-length sequences with bulk-synchronous best-fit packing.

Each pass range-sorts the pending pieces together with the gaps (the free space in open sequences)
by descending size, and scans them as if with a stack. A gap is pushed, and a piece pops the top gap,
which is its successor: the smallest free gap that fits it. Pieces competing for the same gap are
therefore assigned in rank order. No task materializes the stack: a row's stack height is derived
from its rank, and a piece's gap is the preceding row at the same height. Gap sizes are then updated
for the next pass.

Only the row counts per size, at most ``2 * capacity`` values, are collected to the driver.
"""

import json
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetill.llm import arrays, corpus
from cinetill.llm.arrays import Ragged
from cinetill.llm.tokenizing import make_document_encoder
from cinetill.plans.joins import union_all
from cinetill.plans.lineage import (
    delete_materialized,
    materialize,
    repartition_like,
    temporary_results,
)
from cinetill.plans.ordering import number_rows

MAX_SEQUENCE_LENGTH = 2048


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split those longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids`` per piece, with ids as little-endian 32-bit
    integers. The first piece takes the remainder and the others are full. A null or empty text
    yields one piece containing only the end id. Duplicate rows each get their own pieces.
    """
    encode = make_document_encoder(documents.sparkSession, tokenizer_path, end_id)

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in encode(batches):
            piece_counts = -(-ids.lengths // capacity)
            rows = np.repeat(np.arange(len(ids)), piece_counts)
            piece_indices = arrays.concat_ranges(
                np.zeros_like(piece_counts), piece_counts
            )
            ends = (
                ids.bounds[rows + 1]
                - (piece_counts[rows] - 1 - piece_indices) * capacity
            )
            pieces = Ragged(ids.values, np.append(0, ends))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": pieces.bounds[:-1] - ids.bounds[rows],
                    "length": pieces.lengths,
                    "ids": pieces.to_binaries(),
                }
            )

    texts = documents.select(corpus.doc_id(), corpus.text().alias("text"))
    return texts.mapInArrow(
        split_documents, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_best_fit(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` by best fit, keeping the sequence count low.

    Sequences are filled contiguously from offset 0. Rows of equal ``length`` are placed in table
    order, and duplicate rows are placed separately. Existing ``sequence_id`` and ``offset`` columns
    are replaced; all others pass through. Raises ``ValueError`` if a ``length`` is null or outside
    1 to ``capacity``.
    """
    spark = pieces.sparkSession
    indexed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            F.col("length").cast("long").alias("size"),
            F.monotonically_increasing_id().alias("id"),
        )
    )
    pending = indexed_pieces.select("id", "size", F.lit(False).alias("is_gap"))
    placements = [spark.range(0).selectExpr("id", "id as sequence_id", "id as offset")]
    sequence_count = 0
    while (packing_pass := _PackingPass(pending, capacity)).pieces.any():
        new_gaps = spark.range(
            sequence_count, sequence_count + packing_pass.new_sequences
        )
        sequence_count += packing_pass.new_sequences
        with temporary_results(spark) as keep:
            updates = packing_pass.run(
                pending.union(new_gaps.select("id", F.lit(capacity), F.lit(True)))
            )
            updates = materialize(repartition_like(updates, pending))
            placements.append(
                keep(updates.filter("offset is not null").select(placements[0].columns))
            )
            remaining = keep(
                updates.filter("offset is null and size > 0").select(pending.columns)
            )
        delete_materialized(pending)
        pending = remaining
    delete_materialized(pending)
    return indexed_pieces.join(union_all(placements), "id").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, ids`` and the document start ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


class _PackingPass:
    """One packing pass, planned from size histograms of the pending ``pieces`` and ``gaps``."""

    def __init__(self, pending: DataFrame, capacity: int):
        self.capacity = capacity
        self.sizes = np.arange(capacity + 1)
        self.pieces, self.gaps = counts = np.zeros((2, capacity + 1), np.int64)
        for is_gap, size, count in pending.groupBy("is_gap", "size").count().collect():
            if size not in range(1, capacity + 1):
                raise ValueError(
                    f"A piece of length {size} fits no sequence of {capacity}."
                )
            counts[int(is_gap), size] = count
        self.new_sequences = max(
            map(self._needed_for, np.flatnonzero(self.pieces)), default=0
        )
        self.gaps[capacity] += self.new_sequences

    def run(self, pending: DataFrame) -> DataFrame:
        """Assign a sequence and offset to each piece matched to a gap, and update each gap's ``size``."""
        usable = pending.filter(F.col("size") >= int(np.flatnonzero(self.pieces)[0]))
        ranked = number_rows(
            usable, [F.desc("size"), F.desc("is_gap"), "id"], "rank", like=usable
        )
        steps, bases = self._stack_heights()
        step = _lookup_by_size_and_kind(steps)
        is_gap = F.col("is_gap")
        size = F.col("size")
        slots = ranked.select(
            "*", F.explode(F.sequence(F.lit(1), F.abs(step))).alias("slot")
        )
        height = _lookup_by_size_and_kind(bases) + step * F.col("rank") + F.col("slot")

        gap_id = F.when(is_gap, F.col("id"))
        top_gap_id = F.lag(gap_id).over(Window.partitionBy(height).orderBy("rank"))
        matched = slots.withColumn(
            "sequence_id", F.coalesce(gap_id, top_gap_id)
        ).filter("slot = 1")

        is_unmatched = F.col("sequence_id").isNull()
        window = Window.partitionBy(
            "sequence_id", F.when(is_unmatched, F.col("id"))
        ).orderBy("rank")
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        free_space = F.sum(F.when(is_gap, size).otherwise(-size))
        offset = self.capacity - free_space.over(window) - size
        return matched.select(
            "id",
            "is_gap",
            "sequence_id",
            F.when(is_gap, free_space.over(full_window)).otherwise(size).alias("size"),
            F.when(~is_gap & ~is_unmatched, offset).alias("offset"),
        )

    def _needed_for(self, min_size: int) -> int:
        """Return a lower bound on the new sequences needed for pieces of at least ``min_size``."""
        pieces = self.pieces[min_size:]
        gaps = self.gaps[min_size:]
        sizes = self.sizes[min_size:]
        token_bound = -((gaps - pieces) @ sizes // self.capacity)
        count_bound = -(
            (gaps @ (sizes // min_size) - pieces.sum()) // (self.capacity // min_size)
        )
        return int(max(token_bound, count_bound, 0))

    def _stack_heights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a step and base per size and row kind; stack height is ``base + step * rank + slot``.

        A gap is pushed once for each time the longest piece fits in it, so short pieces need few
        passes. Pushes are capped at the number needed to place all pieces.
        """
        shortest, longest = np.flatnonzero(self.pieces)[[0, -1]]
        max_pushes = -(-self.pieces.sum() // self.gaps[longest:].sum())
        pushes = np.clip(self.sizes // longest, 1, max_pushes)
        steps = np.column_stack([np.full_like(pushes, -1), pushes]).ravel()[::-1]
        counts = np.column_stack(
            [self.pieces, self.gaps * (self.sizes >= shortest)]
        ).ravel()[::-1]
        height_before = np.cumsum(steps * counts) - steps * counts
        first_rank = np.cumsum(counts) - counts + 1
        return steps[::-1], (height_before - steps * first_rank - (steps < 0))[::-1]


def _lookup_by_size_and_kind(values: np.ndarray) -> Column:
    """Look up a row's entry in ``values``, which interleaves piece and gap entries by size."""
    lookup_table = F.from_json(F.lit(json.dumps(values.tolist())), "array<bigint>")
    return lookup_table[(2 * F.col("size") + F.col("is_gap").cast("int")).cast("int")]
