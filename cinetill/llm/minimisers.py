"""Minimiser-based text segmentation and utilities for text spans.

A window is a fixed number of consecutive units (words or bytes). Its *minimiser* is the shorter
n-gram within it that has the smallest hash. Equal windows have equal minimisers, and adjacent
windows usually share one, so a text splits into *segments* (super-k-mers): substrings that cover
all consecutive windows with the same minimiser.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cinetill.llm import arrays
from cinetill.llm.arrays import Ragged
from cinetill.llm.words import chain, rolling_reduce

# Compute minimisers in blocks that fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
# Cap the occurrences per segment, because a minimiser can repeat indefinitely in periodic text.
_OCCURRENCES_PER_SEGMENT = 16


@dataclass(frozen=True)
class Segments:
    """Segment offsets into flattened texts, with each segment's minimiser and occurrence count."""

    begins: np.ndarray
    ends: np.ndarray
    minimisers: np.ndarray
    occurrences: np.ndarray


def find_minimiser_runs(
    units: Ragged, window_size: int, minimiser_length: int
) -> tuple[np.ndarray, ...]:
    """Find runs of windows that share a minimiser occurrence, choosing the leftmost on ties.

    Returns each run's start window, exclusive end window, minimiser position and minimiser hash.
    Positions index into ``units.values``, and windows never cross row boundaries.
    """
    num_windows = len(units.values) - window_size + 1
    position_mask = np.uint64((1 << (_BLOCK_SIZE + window_size).bit_length()) - 1)
    block_runs = [np.empty((3, 0), np.int64)]
    for block_start in range(0, num_windows, _BLOCK_SIZE):
        values = units.values[
            block_start : block_start + _BLOCK_SIZE + window_size - 1
        ].astype(np.uint64)
        hashes = rolling_reduce(chain, values, minimiser_length)
        packed_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        window_minima = rolling_reduce(
            np.minimum, packed_keys, window_size - minimiser_length + 1
        )
        starts = np.flatnonzero(arrays.changes(window_minima))
        positions = (window_minima[starts] & position_mask).view(np.int64)
        block_runs.append(
            np.stack(
                [
                    block_start + starts,
                    block_start + positions,
                    hashes[positions].view(np.int64),
                ]
            )
        )
    runs = np.hstack(block_runs)
    starts, positions, hashes = runs[:, arrays.changes(runs[1])]
    row_indices = units.owners_of(positions)
    stops = np.minimum(
        np.append(starts, num_windows)[1:],
        units.bounds[row_indices + 1] - window_size + 1,
    )
    starts = np.maximum(starts, units.bounds[row_indices])
    return tuple(
        column[starts < stops] for column in (starts, stops, positions, hashes)
    )


def find_segments(units: Ragged, window_size: int, minimiser_length: int) -> Segments:
    """Merge adjacent runs with the same minimiser into segments, with offsets measured in units."""
    starts, stops, positions, hashes = find_minimiser_runs(
        units, window_size, minimiser_length
    )
    occurrence_indices = np.arange(len(hashes)) - arrays.run_start_indices(
        arrays.changes(hashes, units.owners_of(positions))
    )
    first_runs = np.flatnonzero(occurrence_indices % _OCCURRENCES_PER_SEGMENT == 0)
    occurrences = np.diff(first_runs, append=len(hashes))
    ends = stops[first_runs + occurrences - 1] + window_size - 1
    return Segments(starts[first_runs], ends, hashes[first_runs], occurrences)


def spans_to_merged_ranges(
    texts: Ragged, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text spans to sorted, merged ranges of positions in ``texts.values``."""
    text_offsets = np.repeat(
        texts.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    begins, ends = (
        text_offsets + endpoints.to_numpy() for endpoints in spans.flatten().flatten()
    )
    return merge_ranges(texts, begins, ends)


def ranges_to_span_lists(
    texts: Ragged, begins: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Convert sorted ranges of positions in ``texts.values`` to a list of spans per text."""
    text_offsets = texts.bounds[texts.owners_of(begins)]
    spans = arrays.to_struct_array(begin=begins - text_offsets, end=ends - text_offsets)
    return arrays.to_list_array(np.searchsorted(begins, texts.bounds), spans)


def merge_ranges(
    texts: Ragged, begins: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping ranges within each text."""
    order = np.argsort(begins)
    begins = begins[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_range_start = arrays.changes(texts.owners_of(begins))
    is_range_start[1:] |= begins[1:] > max_ends[:-1]
    return begins[is_range_start], max_ends[np.roll(is_range_start, -1)]
