"""Patched frame-of-reference (PFOR) encoding of token ids (Zukowski et al., 2006).

A block stores ``BLOCK_SIZE`` ids as deltas from its minimum. The low bits are bit-packed at a width
that fits most deltas, and the few that need more bits are patched from an exception list::

    minimum u32 | width u8 | exceptions u8 | bytes per patch u8
    width bit planes of BLOCK_SIZE bits, least significant first
    per exception: position u8, then its high bits as a little-endian integer
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cinetill.llm.arrays import Ragged, concat_ranges
from cinetill.llm.tokenizing import TOKEN_DTYPE

BLOCK_SIZE = 128

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", TOKEN_DTYPE), ("width", "u1"), ("exceptions", "u1"), ("patch", "u1")]
)


def encode_blocks(ids: np.ndarray, percentile: float) -> Ragged:
    """Encode ids as one row of bytes per block, padding the final block with the last id.

    Each block's bit width is the bit length of its delta at ``percentile``.
    """
    values = np.pad(
        ids.astype(TOKEN_DTYPE), (0, -len(ids) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_values = np.sort(values, axis=1)
    minima = sorted_values[:, 0]
    values = values - minima[:, None]
    widths = _bit_lengths(
        sorted_values[:, round(percentile / 100 * (BLOCK_SIZE - 1))] - minima
    )
    patch_bytes = (_bit_lengths(sorted_values[:, -1] - minima) - widths + 7) // 8
    high_bits = values >> widths[:, None].astype(TOKEN_DTYPE)
    block_indices, positions = np.nonzero(high_bits)
    exception_counts = np.bincount(block_indices, minlength=len(values))
    headers = np.rec.fromarrays(
        [minima, widths, exception_counts, patch_bytes], dtype=_HEADER_DTYPE
    )

    sizes = (
        _HEADER_DTYPE.itemsize
        + _PLANE_BYTES * widths
        + exception_counts * (1 + patch_bytes)
    )
    encoded = Ragged.of_lengths(np.zeros(sizes.sum(), np.uint8), sizes)
    data, starts = encoded.values, encoded.bounds[:-1]
    data[concat_ranges(starts, starts + _HEADER_DTYPE.itemsize)] = np.frombuffer(
        headers, np.uint8
    )
    for bit in range(widths.max(initial=0)):
        plane = np.packbits(values & (1 << bit) != 0, axis=1)
        _bit_plane_view(data, True)[_plane_starts(starts[widths > bit], bit)] = plane[
            widths > bit
        ]
    _, exception_offsets = _locate_exceptions(headers, starts)
    data[exception_offsets], patches = positions, high_bits[block_indices, positions]
    for byte in range(patch_bytes.max(initial=0)):
        has_byte = patch_bytes[block_indices] > byte
        data[exception_offsets[has_byte] + 1 + byte] = patches[has_byte] >> 8 * byte
    return encoded


def decode_blocks(encoded: Ragged) -> np.ndarray:
    """Decode the output of ``encode_blocks`` into a flat array with ``BLOCK_SIZE`` ids per block."""
    data, starts = encoded.values, encoded.bounds[:-1]
    headers = data[concat_ranges(starts, starts + _HEADER_DTYPE.itemsize)].view(
        _HEADER_DTYPE
    )
    widths = headers["width"]
    values = np.zeros((len(starts), BLOCK_SIZE), TOKEN_DTYPE)
    for bit in range(widths.max(initial=0)):
        plane = np.zeros((len(starts), _PLANE_BYTES), np.uint8)
        plane[widths > bit] = _bit_plane_view(data, False)[
            _plane_starts(starts[widths > bit], bit)
        ]
        values |= np.unpackbits(plane, axis=1).astype(TOKEN_DTYPE) << bit
    block_indices, exception_offsets = _locate_exceptions(headers, starts)
    patches = np.zeros(len(exception_offsets), TOKEN_DTYPE)
    for byte in range(headers["patch"].max(initial=0)):
        has_byte = headers["patch"][block_indices] > byte
        patches[has_byte] |= (
            data[exception_offsets[has_byte] + 1 + byte].astype(TOKEN_DTYPE) << 8 * byte
        )
    values[block_indices, data[exception_offsets]] |= patches << widths[block_indices]
    return (values + headers["minimum"][:, None]).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _bit_plane_view(data: np.ndarray, writeable: bool) -> np.ndarray:
    return sliding_window_view(data, _PLANE_BYTES, writeable=writeable)


def _plane_starts(starts: np.ndarray, bit: np.ndarray | int) -> np.ndarray:
    return starts + _HEADER_DTYPE.itemsize + _PLANE_BYTES * bit


def _locate_exceptions(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of every exception."""
    exception_counts = headers["exceptions"].astype(np.int64)
    block_indices = np.repeat(np.arange(len(starts)), exception_counts)
    list_starts = _plane_starts(starts, headers["width"].astype(np.int64))
    entry_indices = concat_ranges(np.zeros_like(exception_counts), exception_counts)
    return block_indices, list_starts[block_indices] + entry_indices * (
        1 + headers["patch"][block_indices]
    )
