"""Tests for nearest-neighbour search in large, partially overlapping groups.

Results must be exact without enumerating every pair of members.
"""

from collections import Counter
from random import Random

import numpy as np
import pytest

from cinetill.plans import masks, partners
from cinetill.plans.masks import top_n_by_shared_bits
from cinetill.plans.partners import find_nearest_neighbours
from tests.support import to_multiset

MEMBERSHIPS_SCHEMA = "group bigint, item bigint"


def generate_dense_memberships(
    num_groups: int, num_items: int
) -> list[tuple[int, int]]:
    rng = Random(num_items)
    return [
        (g, item)
        for g in range(num_groups)
        for item in rng.sample(range(num_items), num_items // 2)
    ]


def brute_force_top_cooccurrences(
    memberships: list[tuple[int, int]], k: int
) -> Counter:
    groups, items = np.array(memberships).T
    incidence = np.zeros((items.max() + 1, groups.max() + 1))
    incidence[items, groups] = 1
    cooccurrences = (incidence @ incidence.T).astype(int)
    np.fill_diagonal(cooccurrences, 0)
    return to_multiset(
        (item, rank, int(neighbour), int(counts[neighbour]))
        for item, counts in enumerate(cooccurrences)
        for rank, neighbour in enumerate(np.argsort(-counts, kind="stable")[:k], 1)
        if counts[neighbour]
    )


@pytest.fixture
def candidates(monkeypatch) -> Counter:
    """Count candidates passed between mask digits (``offers``) and member pairs (``meetings``)."""
    row_counts = Counter()
    original_supersede = masks.supersede
    original_meetings = partners.meetings

    def record_row_count(name, df):
        row_counts[name] += df.count()
        return df

    monkeypatch.setattr(
        masks,
        "supersede",
        lambda *args: record_row_count("offers", original_supersede(*args)),
    )
    monkeypatch.setattr(
        partners,
        "meetings",
        lambda df: record_row_count("meetings", original_meetings(df)),
    )
    return row_counts


@pytest.mark.parametrize(("width", "n"), [(1, 2), (8, 3), (11, 1), (63, 4)])
def test_top_n_by_shared_bits_matches_brute_force(frame, width, n):
    rng = Random(width)
    distinct_masks = {0, 2**width - 1, *(rng.getrandbits(width) for _ in range(20))}
    rows = [
        (mask, rng.getrandbits(64) - 2**63)
        for mask in distinct_masks
        for _ in range(rng.randint(1, n))
    ]
    expected = [
        (mask, key, -neg_shared_bits)
        for mask in distinct_masks
        for neg_shared_bits, key in sorted(
            (-(mask & other).bit_count(), key) for other, key in rows
        )[:n]
        if neg_shared_bits
    ]
    top_n_df = top_n_by_shared_bits(frame("mask bigint, id bigint", rows), width, n)
    assert to_multiset(top_n_df, "mask", "id", "shared") == to_multiset(expected)


def test_top_n_by_shared_bits_returns_no_rows_for_empty_input(frame):
    assert top_n_by_shared_bits(frame("mask bigint, id bigint", []), 9, 3).isEmpty()


def test_candidate_count_scales_linearly_in_large_overlapping_groups(frame, candidates):
    candidate_counts = []
    for num_items in (1000, 2000):
        candidates.clear()
        memberships = generate_dense_memberships(20, num_items)
        neighbours_df = find_nearest_neighbours(
            frame(MEMBERSHIPS_SCHEMA, memberships), 10
        )
        expected = brute_force_top_cooccurrences(memberships, 10)
        assert (
            to_multiset(neighbours_df, "item", "place", "partner", "shared") == expected
        )
        assert candidates["meetings"] == 0
        candidate_counts.append(candidates["offers"])
    assert candidate_counts[1] < 2.1 * candidate_counts[0]


def test_cooccurrences_sum_across_small_medium_and_bitmasked_groups(frame, candidates):
    rng = Random(5)
    sizes = [rng.randint(2, 4) for _ in range(200)] + [
        rng.randint(5, 30) for _ in range(70)
    ]
    memberships = generate_dense_memberships(10, 300) + [
        (group, item)
        for group, size in enumerate(sizes, start=10)
        for item in rng.sample(range(340), size)
    ]
    neighbours_df = find_nearest_neighbours(
        frame(MEMBERSHIPS_SCHEMA, memberships), 3, tile_size=4
    )
    expected = brute_force_top_cooccurrences(memberships, 3)
    assert to_multiset(neighbours_df, "item", "place", "partner", "shared") == expected
    assert candidates["offers"] > 0
    assert candidates["meetings"] <= sum(size * (size - 1) // 2 for size in sizes)
