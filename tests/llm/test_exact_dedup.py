"""Test exact deduplication against a plain Python reference that groups by normalized text."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cinetill.llm.exact_dedup import drop_copies, find_copies
from tests.llm.corpora import hex_digest, least, make_edge_case_documents
from tests.support import to_multiset


def group_ids_by_content(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return groups


def expected_report(rows) -> list[tuple]:
    return [
        (doc_id, keep_id, len(ids), doc_id == keep_id, hex_digest(content))
        for content, ids in group_ids_by_content(rows).items()
        for keep_id in [least(ids)]
        for doc_id in ids
    ]


@pytest.mark.parametrize("digest", [F.xxhash64, lambda text: F.length(text) % 2])
def test_finds_duplicates_by_content_despite_hash_collisions(documents, digest):
    rows = make_edge_case_documents()
    assert to_multiset(find_copies(documents(rows), digest=digest)) == to_multiset(
        expected_report(rows)
    )


@pytest.mark.parametrize("salts", [1, 2])
def test_finds_duplicates_in_skewed_data(documents, salts):
    rows = [(n, "the  same" if n % 3 == 1 else f"text {n}") for n in range(6000)]
    assert to_multiset(find_copies(documents(rows), salts)) == to_multiset(
        expected_report(rows)
    )


def test_dedup_keeps_one_unchanged_row_per_group(documents):
    rows = make_edge_case_documents()
    docs = documents(rows)
    deduplicated = drop_copies(docs)
    assert deduplicated.dtypes == docs.dtypes and to_multiset(
        deduplicated
    ) <= to_multiset(docs)
    expected_ids = {
        text: [least(ids)] for text, ids in group_ids_by_content(rows).items()
    }
    assert group_ids_by_content(deduplicated.collect()) == expected_ids


@pytest.mark.parametrize("operator", [find_copies, drop_copies])
def test_empty_input_returns_no_rows(documents, operator):
    assert operator(documents([])).collect() == []
