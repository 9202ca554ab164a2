"""Test near-duplicate clustering against a brute-force pairwise comparison of shingle sets."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cinetill.llm import near_dedup, sketches
from cinetill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from cinetill.llm.sketches import Similarity
from tests.llm.corpora import (
    replace_random_words,
    least,
    make_edge_case_documents,
    generate_prose,
    split_words,
)
from tests.support import to_multiset


def shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_near_dedup(rows) -> list[tuple]:
    shingle_sets = [shingles(row[1]) for row in rows]
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        num_shared = len(shingle_sets[a] & shingle_sets[b])
        is_similar = num_shared and 100 * num_shared >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - num_shared
        )
        if is_similar and clusters[a] is not clusters[b]:
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    roots = [least(rows[member][0] for member in cluster) for cluster in clusters]
    return [
        (row[0], len(s), root, row[0] == root)
        for row, s, root in zip(rows, shingle_sets, roots)
    ]


def numbered_words(first: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(first, stop))


def test_matches_brute_force_on_edge_cases_and_pairs_near_threshold(documents):
    rows = make_edge_case_documents()
    for pair in range(40):
        first, shift = 1000 * pair, 10 + pair % 2
        rows += [
            (first + 1000 + n, numbered_words(first + n, first + n + 74))
            for n in (0, shift)
        ]
    rows += [
        (-100 - n, numbered_words(10**6 + 8 * n, 10**6 + 8 * n + 80)) for n in range(12)
    ]
    expected = brute_force_near_dedup(rows)
    assert {
        (1010, 70, 1000, False),
        (2011, 70, 2011, True),
        (-100, 76, -111, False),
    } < {*expected}
    assert to_multiset(find_near_duplicates(documents(rows))) == to_multiset(expected)


def test_matches_brute_force_with_small_block_size(documents):
    rng = Random(1)
    original = generate_prose(rng, 160)
    rows = [
        (n, replace_random_words(rng, original, rng.randint(2, 6))) for n in range(150)
    ]
    expected = brute_force_near_dedup(rows)
    assert 5 < len({row[2] for row in expected}) < 100
    assert to_multiset(
        find_near_duplicates(documents(rows), block_size=4)
    ) == to_multiset(expected)


@pytest.fixture
def confirmations(monkeypatch) -> list[int]:
    """Record how many candidate pairs each ``_confirm`` call receives for exact comparison."""
    pair_counts = []
    original_confirm = near_dedup._ComponentFinder._confirm

    def confirm_spy(finder, candidates):
        pair_counts.append(candidates.selectExpr("explode(partners)").count())
        return original_confirm(finder, candidates)

    monkeypatch.setattr(near_dedup._ComponentFinder, "_confirm", confirm_spy)
    return pair_counts


def test_large_cluster_needs_linear_number_of_comparisons(documents, confirmations):
    rng = Random(2)
    original = generate_prose(rng, 150)
    docs = documents([(n, replace_random_words(rng, original, 1)) for n in range(1500)])
    assert to_multiset(find_near_duplicates(docs, block_size=64), "component_id") == {
        (0,): 1500
    }
    assert sum(confirmations) < 3000


def test_shared_template_does_not_trigger_all_pairs_comparison(
    documents, confirmations
):
    def make_page(page_id: int, num_words: int = 20) -> str:
        return f"{numbered_words(0, 100)} {numbered_words(1000 * page_id, 1000 * page_id + num_words)}"

    docs = documents(
        [
            *((n, make_page(n)) for n in range(1, 1500)),
            (1500, make_page(7, num_words=19)),
        ]
    )
    dropped = find_near_duplicates(docs, block_size=32).filter("not kept")
    assert to_multiset(dropped, "doc_id", "component_id") == to_multiset([(1500, 7)])
    assert sum(confirmations) < 7000


def test_comparisons_scale_with_true_matches_when_pages_share_paragraphs(
    documents, confirmations
):
    def make_page() -> str:
        paragraph_ids = sorted(rng.sample(range(1, 41), 8))
        paragraphs = (numbered_words(1000 * n, 1000 * n + 30) for n in paragraph_ids)
        return " ".join([numbered_words(0, 400), *paragraphs])

    rng = Random(3)
    rows = [(n, make_page()) for n in range(300)]
    assert to_multiset(find_near_duplicates(documents(rows))) == to_multiset(
        brute_force_near_dedup(rows)
    )
    shingle_sets = [set(map(hash, shingles(text))) for _, text in rows]
    overlaps = [
        len(a & b) / (len(a) + len(b)) for a, b in combinations(shingle_sets, 2)
    ]
    num_matches, num_close_pairs = (
        sum(o >= threshold / (1 + threshold) for o in overlaps)
        for threshold in (0.75, 0.62)
    )
    assert (
        num_matches
        and sum(confirmations) < len(rows) + 5 * num_matches < num_close_pairs / 4
    )


def test_dedup_keeps_one_unchanged_row_per_cluster(documents):
    text = numbered_words(0, 60)
    docs = documents(
        [
            (4, f"{text} a"),
            (4, f"{text} a"),
            (None, text),
            (9, text),
            (7, None),
            (8, ""),
            (5, "b"),
        ]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated, "doc_id", "text") == to_multiset(
        [(4, f"{text} a"), (7, None), (8, ""), (5, "b")]
    )


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicates(documents([])).collect() == []


@pytest.mark.parametrize(
    ("shift", "exact", "spread"), [(50, 0.75, 0.03), (5, 345 / 355, 0.01)]
)
def test_odd_sketch_estimates_are_unbiased_with_lower_variance_at_high_similarity(
    shift, exact, spread
):
    starts = [
        first + offset for first in range(0, 300_000, 1000) for offset in (0, shift)
    ]
    texts = [numbered_words(start, start + 354) for start in starts]
    bits = sketches.as_matrix(Similarity().signatures(pa.array(texts)).field("sketch"))
    estimates = sketches.estimate(bits[::2], bits[1::2])
    assert abs(estimates.mean() - exact) < 0.005 and np.std(estimates) < spread
    assert estimates.min() > Similarity().least_estimate
