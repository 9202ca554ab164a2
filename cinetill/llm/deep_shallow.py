"""Deep-shallow suffix sorting within one bucket (Manzini and Ferragina, 2004).

Multikey quicksort orders suffixes up to a shallow depth. Suffixes that still tie share long
prefixes, on which quicksort is slow, so a blind trie sorts them with one full comparison each.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cinetill.llm.arrays import changes
from cinetill.llm.words import sliding_uint64_view

SHALLOW_DEPTH = 96

_PREFIX_MASKS = np.array(
    [(1 << 64) - (1 << (64 - 8 * count)) for count in range(9)], np.uint64
)


def suffix_array(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes ``data[start:end]``.

    Returns the suffix indices in sorted order and the LCP array: the length of the longest common
    prefix of each suffix and its predecessor in that order.
    """
    order, is_group_start = _multikey_quicksort(data, starts, ends)
    text = data.tobytes()
    slices = [slice(*pair) for pair in zip(starts.tolist(), ends.tolist())]
    order = order.tolist()
    for start, stop in pairwise([*np.flatnonzero(is_group_start).tolist(), len(order)]):
        if stop - start > 1:
            order[start:stop] = _blind_sort(
                {i: text[slices[i]] for i in order[start:stop]}
            )
    order = np.array(order, np.int64)
    return order, _compute_lcp_array(data, starts[order], ends[order])


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``SHALLOW_DEPTH`` bytes and flag where that prefix changes.

    Keys are eight bytes long. Each pass does a three-way partition of every unresolved group around
    a random pivot, and suffixes equal to the pivot advance to their next key.
    """
    key_view = sliding_uint64_view(data, ">")
    rng = np.random.default_rng(0)
    order = np.arange(len(starts))
    active = np.arange(len(starts))
    depth = np.zeros(len(starts), np.int64)
    is_group_start = active == 0
    while active.size:
        suffixes = order[active]
        offsets = np.minimum(starts[suffixes] + depth, ends[suffixes])
        keys = (
            key_view[offsets] & _PREFIX_MASKS[np.minimum(ends[suffixes] - offsets, 8)]
        )
        group_starts = np.flatnonzero(is_group_start[active])
        group_sizes = np.diff(group_starts, append=len(active))
        pivot = np.repeat(keys[group_starts + rng.integers(group_sizes)], group_sizes)
        partition_ids = (
            np.repeat(3 * group_starts, group_sizes) + (keys >= pivot) + (keys > pivot)
        )
        permutation = np.argsort(partition_ids, kind="stable")
        order[active], depth = (
            suffixes[permutation],
            (depth + 8 * (keys == pivot))[permutation],
        )
        is_group_start[active] = is_boundary = changes(partition_ids[permutation])
        is_unresolved = ~(is_boundary & np.roll(is_boundary, -1)) & (
            depth < SHALLOW_DEPTH
        )
        active = active[is_unresolved]
        depth = depth[is_unresolved]
    return order, is_group_start


def _blind_sort(suffixes: dict[int, bytes]) -> Iterator[int]:
    """Yield suffix indices in sorted order using a blind trie, which stores only branch points.

    An internal node is ``(depth, children by byte)`` and a leaf lists equal suffixes. Following
    only the branching bytes leads to a leaf with the longest common prefix with a new suffix.
    """
    first_index, *other_indices = suffixes
    trie = {b"": [first_index]}
    for index in other_indices:
        suffix, node = suffixes[index], trie[b""]
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(suffix[depth : depth + 1]) or next(
                iter(children.values())
            )
        closest = suffixes[node[0]]
        if suffix == closest:
            node.append(index)
            continue
        lcp = _common_prefix_length(suffix, closest)
        children, edge = trie, b""
        while isinstance(node := children[edge], tuple) and node[0] < lcp:
            children, edge = node[1], suffix[node[0] : node[0] + 1]
        if not isinstance(node, tuple) or node[0] > lcp:
            node = children[edge] = (lcp, {closest[lcp : lcp + 1]: node})
        node[1][suffix[lcp : lcp + 1]] = [index]

    stack = [trie[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [node[1][edge] for edge in sorted(node[1], reverse=True)]
        else:
            yield from node


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def _compute_lcp_array(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    lengths = ends - starts
    width = lengths.max(initial=0) + 1
    suffixes = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(starts), np.int64)
    lcp[1:] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return lcp
