"""Test term counts and source divergences against pure-Python reference implementations."""

import re
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinetill.llm import source_divergence, term_counts
from cinetill.llm.source_divergence import audit_sources
from tests.llm.corpora import make_edge_case_documents, generate_prose
from tests.support import to_multiset

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
CONFLICTING_COLUMNS = (
    "term uses documents total part item value rank p q shard block".split()
)


def extract_terms(text: str | None) -> list[str]:
    terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower().decode() for term in terms]


def expected_term_counts(rows) -> list[tuple]:
    term_freqs, doc_freqs = Counter(), Counter()
    for _, text, lang, source in rows:
        keys = [(lang or "", source or "", term) for term in extract_terms(text)]
        term_freqs.update(keys)
        doc_freqs.update(set(keys))
    return [(*key, term_freqs[key], doc_freqs[key]) for key in term_freqs]


def brute_force_divergences(rows, min_documents: int = 10) -> list[tuple]:
    term_freqs = defaultdict(dict)
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        term_freqs[lang or ""].setdefault(source or "", Counter()).update(
            extract_terms(text)
        )
        doc_freqs[lang or ""].update(set(extract_terms(text)))

    def compute_scaled_shares(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
        total = sum(counts[term] + 2 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}

    def term_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    def rank_by_value(values: dict[str, int]) -> list[tuple]:
        items = sorted(values, key=lambda item: (-values[item], item.encode()))
        return [(item, values[item], rank) for rank, item in enumerate(items, 1)]

    results = []
    for lang, sources in term_freqs.items():
        vocabulary = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        overall_shares = compute_scaled_shares(
            sum(sources.values(), Counter()), vocabulary
        )
        shares_by_source = {
            source: compute_scaled_shares(counts, vocabulary)
            for source, counts in sources.items()
        }
        for source, p in shares_by_source.items():
            other_sources = {
                name: q for name, q in shares_by_source.items() if name != source
            }
            pair_scores = {
                name: sum(term_divergence(p[t], q[t]) for t in vocabulary)
                for name, q in other_sources.items()
            }
            overrepresented = [
                t for t in vocabulary if sources[source][t] and p[t] > overall_shares[t]
            ]
            term_scores = {
                term: term_divergence(p[term], overall_shares[term])
                for term in overrepresented
            }
            results += [
                (lang, source, "pair", *row) for row in rank_by_value(pair_scores)
            ]
            results += [
                (lang, source, "term", *row) for row in rank_by_value(term_scores)[:10]
            ]
    return results


@pytest.fixture
def sourced(frame):
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return (
        lambda rows: frame(DOCUMENTS_SCHEMA, rows)
        .repartition(3)
        .withColumns(extra_columns)
    )


def odd_sources() -> list[tuple]:
    rng = Random(1)
    rows = [
        (*row, rng.choice(["a", "a", "b", "", None, "🎬", "ｚ"]))
        for row in make_edge_case_documents()
    ]
    tied_text = "ｚ 🎬 É é Same " + "x" * 17 + " " + "x" * 16
    rows += [(n, tied_text, "en", "twin") for n in range(10)] + [
        (1, tied_text, "en", "other twin")
    ] * 10
    return rows + [
        (1, "123", "en", "numbers"),
        (2, "q" * 5_000_000, "en", "one long term"),
    ]


def test_counts_and_divergences_match_reference_on_edge_cases(sourced):
    rows = odd_sources()
    assert to_multiset(term_counts.count_terms(sourced(rows))) == to_multiset(
        expected_term_counts(rows)
    )
    report_df = audit_sources(sourced(rows))
    assert report_df.schema.simpleString().endswith(
        "item:string,value:bigint,rank:int>"
    )
    assert to_multiset(report_df) == to_multiset(brute_force_divergences(rows))


def test_divergences_match_reference_with_small_tiles(sourced, many_partitions):
    rng = Random(2)
    rows = [
        (n, generate_prose(rng, n % 40), rng.choice("de"), f"s{n % 9}")
        for n in range(200)
    ]
    report_df = audit_sources(sourced(rows), min_documents=3, tile=(2, 7))
    assert to_multiset(report_df) == to_multiset(brute_force_divergences(rows, 3))


def test_handles_input_without_terms(sourced):
    assert audit_sources(sourced([])).collect() == []
    assert to_multiset(
        audit_sources(sourced([(1, None, None, None), (2, "", "", "b")]))
    ) == to_multiset([("", "", "pair", "b", 0, 1), ("", "b", "pair", "", 0, 1)])


def test_scaled_share_is_exact_for_large_counts(frame):
    term_freq, total = 3 * 10**12 + 1, 10**14 + 7
    totals_df = frame("total bigint, n_terms bigint", [(total, 5)])
    share = totals_df.select(
        source_divergence._scaled_share(F.lit(term_freq), "total")
    ).first()[0]
    assert share == 1 + 10**9 * (term_freq + 2) // (total + 10)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(
                st.sampled_from(
                    ["a", "A", "abcdefg", "abcdefgh", "é", " ", "\0", "[", "1"]
                )
            ),
            st.sampled_from("xy"),
        ),
        min_size=1,
    )
)
def test_packed_and_padded_terms_are_counted_exactly(samples):
    rows = [(0, "".join(parts), "en", source) for parts, source in samples]
    batch = pa.record_batch(
        list(map(list, zip(*rows))), ["doc_id", "text", "lang", "source"]
    )
    actual = [
        row
        for output_batch in term_counts._count_batches([batch])
        for row in output_batch.to_pylist()
    ]
    assert to_multiset(actual) == to_multiset(expected_term_counts(rows))
