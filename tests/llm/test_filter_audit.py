"""Test the filter audit against a plain Python reference that runs every filter permutation."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations
from math import factorial
from random import Random

import pytest
from pyspark.sql import functions as F

from cinetill.llm.filter_audit import (
    audit_filters,
    audit_standard_filters,
    evaluate_standard_filters,
)
from cinetill.llm.shapley import shapley_coefficients
from tests.llm.corpora import make_edge_case_documents, split_words
from tests.support import to_multiset

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
CONFLICTING_COLUMNS = (
    "A B C D E part words digest quality toxic good_lost kept step".split()
)


def get_failed_filters(doc_id: int | None, text: str, rows) -> set[str]:
    words = split_words(text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in rows
        if other_id is not None and (other_text or "") == text
    ]
    filter_results = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any(doc_id is None or other_id < doc_id for other_id in same_text_ids),
    }
    return {name for name, failed in filter_results.items() if failed}


def brute_force_audit(rows, labels) -> list[tuple]:
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[n] == 1} - {None} for n in (1, 2)
    )
    docs_by_source = defaultdict(list)
    for doc_id, text, source in rows:
        docs_by_source[source or ""].append(
            (doc_id, get_failed_filters(doc_id, text or "", rows))
        )
    results, shapley_totals = [], Counter()
    for part, documents in docs_by_source.items():
        for order in permutations("ABCDE"):
            remaining = documents
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    document for document in remaining if name not in document[1]
                ]
                redundant = sum(name in failed for _, failed in documents) - len(
                    removed
                )
                unique = sum(failed == {name} for _, failed in documents)
                removed_per_label = (
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed),
                    redundant,
                    unique,
                    *removed_per_label,
                )
                results.append((part, "".join(order), step, *counts))
                shapley_totals[part, name] += len(removed)
    return [(*row, shapley_totals[row[0], row[1][row[2] - 1]]) for row in results]


@pytest.fixture
def sourced(frame):
    extra_cols = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return (
        lambda rows: frame(DOCUMENTS_SCHEMA, rows)
        .repartition(3)
        .withColumns(extra_cols)
    )


def test_audit_matches_brute_force_on_edge_cases(sourced, frame):
    rng = Random(3)
    rows = [
        (*row[:2], rng.choice(["a", "b", "", None]))
        for row in make_edge_case_documents()
    ]
    rows += [(900, "SHOUT # " * 700_000, "a"), (901, "SHOUT # " * 700_000, "alone")]
    labels = [
        (row[0], rng.choice([0, 1, None]), rng.choice([0, 1, 2]))
        for row in rows[5:] * 2
    ]
    report = audit_standard_filters(
        sourced(rows), frame(LABELS_SCHEMA, [*labels, (12345, 1, 1)])
    )
    assert to_multiset(report) == to_multiset(brute_force_audit(rows, labels))


def test_filters_at_threshold_boundaries(sourced, frame):
    def make_distinct_words(count: int) -> str:
        return " ".join(f"w{n}" for n in range(count))

    texts = [
        make_distinct_words(199),
        make_distinct_words(200),
        "a b a b",
        "a b a b a",
        "A" + "é" * 49,
        "A" + "é" * 48,
    ]
    outcomes = evaluate_standard_filters(
        sourced(list(enumerate(texts))), frame(LABELS_SCHEMA, [])
    )
    failed = {r.doc_id: "".join(n for n in "ABCDE" if r[n]) for r in outcomes.collect()}
    assert failed == {0: "A", 1: "", 2: "A", 3: "AB", 4: "A", 5: "AC"}


def test_empty_input_returns_no_rows(sourced, frame):
    assert audit_standard_filters(sourced([]), frame(LABELS_SCHEMA, [])).collect() == []


def test_audit_supports_custom_filters(frame):
    rows = [("p", True, True), ("p", True, None), ("p", False, False)]
    report = audit_filters(frame("part string, X boolean, Y boolean", rows), ["X", "Y"])
    assert to_multiset(report) == to_multiset(
        [
            ("p", "XY", 1, 1, 2, 0, 1, 3),
            ("p", "XY", 2, 1, 0, 1, 0, 1),
            ("p", "YX", 1, 2, 1, 0, 0, 1),
            ("p", "YX", 2, 1, 1, 1, 1, 3),
        ]
    )


@pytest.mark.parametrize("players", range(1, 7))
def test_shapley_coefficients_give_mean_marginal_contribution(players):
    rng = Random(players)
    payoffs = [0, *(rng.randrange(10**20) for _ in range(1, 1 << players))]
    contributions = Counter()
    for order in permutations(range(players)):
        coalition = 0
        for player in order:
            contributions[player] += (
                payoffs[coalition | 1 << player] - payoffs[coalition]
            )
            coalition |= 1 << player
    for player, weights in enumerate(shapley_coefficients(players)):
        assert all((weight * factorial(players)).is_integer() for weight in weights)
        shapley_value = sum(weight * payoff for weight, payoff in zip(weights, payoffs))
        assert shapley_value == Fraction(contributions[player], factorial(players))
