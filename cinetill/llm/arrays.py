"""Utilities for processing Spark's Arrow batches as flat NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "Ragged":
        return cls(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """View a string or binary array as rows of bytes. The array must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[begin:end] for begin, end in pairwise(self.bounds.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owners_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def sums(self) -> np.ndarray:
        """Sum the integer or boolean values of each row."""
        prefix_sums = np.concatenate([[0], np.cumsum(self.values, dtype=np.int64)])
        return np.diff(prefix_sums[self.bounds])

    def view(self, kind: np.dtype) -> "Ragged":
        """Reinterpret rows of bytes as rows of the wider integer dtype ``kind``."""
        return Ragged(self.values.view(kind), self.bounds // kind.itemsize)

    def to_binaries(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = self.bounds * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return to_list_array(self.bounds, pa.array(self.values))


def concat_ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(begin, end)`` over all pairs."""
    lengths = ends - begins
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the nearest run start at or before it."""
    return np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]


def distinct(rows: Ragged) -> Ragged:
    """Return the sorted distinct values of each row."""
    rows = Ragged(rows.values.copy(), rows.bounds)
    for row in rows:
        row.sort()
    is_first = changes(rows.values)
    is_first[rows.bounds[:-1][rows.lengths > 0]] = True
    unique_indices = np.flatnonzero(is_first)
    return Ragged(
        rows.values[unique_indices], np.searchsorted(unique_indices, rows.bounds)
    )


def to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Zip arrays into an Arrow array of structs."""
    return pa.record_batch(fields).to_struct_array()


def chunk_by_bytes(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split texts into slices of about ``size`` bytes to limit the size of intermediate arrays."""
    return chunk_by_lengths(pc.binary_length(texts).to_numpy(), size)


def chunk_by_lengths(lengths: np.ndarray, size: int) -> Iterator[slice]:
    """Split rows into slices whose lengths sum to about ``size``."""
    chunk_ids = np.cumsum(lengths, dtype=np.int64) // size
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(lengths)]
    return (slice(begin, end) for begin, end in pairwise(boundaries))


def map_texts(
    function: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    size: int = CHUNK_BYTES
) -> Column:
    """Apply ``function`` as an Arrow UDF, one chunk at a time. The first column must hold text."""

    def apply(*arrays: pa.Array) -> pa.Array:
        chunks = chunk_by_bytes(arrays[0], size)
        return pa.concat_arrays(
            [function(*(array[chunk] for array in arrays)) for chunk in chunks]
        )

    return F.arrow_udf(apply, return_type)(*columns)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Repartition by integer ``keys`` and apply ``function`` to batches of complete groups.

    Groups must be of bounded size. Most have two or three rows, so batching amortises the call
    overhead. Spark sorts and spills the partition, so Python only holds about one Arrow batch.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(function, _align_batches_to_groups(batches, keys))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(apply, schema)
    )


def numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns of a batch as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(changes(*numbers(batch, *keys)))[-1]
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending
