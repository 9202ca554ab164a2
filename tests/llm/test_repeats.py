"""Test word- and byte-level substring deduplication against a brute-force reference."""

import os
from collections import Counter
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinetill.llm import arrays
from cinetill.llm.deep_shallow import suffix_array
from cinetill.llm.substring_dedup import remove_repeated_windows
from cinetill.llm.suffix_dedup import remove_repeated_bytes, trim_repeated_bytes
from tests.llm.corpora import make_edge_case_documents, generate_prose, split_words
from tests.support import to_multiset


def brute_force_repeats(rows, tokenize, window_size: int, join_tokens) -> list[tuple]:
    sequences = [tokenize(row[1]) for row in rows]
    counts = Counter(
        s[i : i + window_size]
        for s in sequences
        for i in range(len(s) - window_size + 1)
    )
    results = []
    for row, tokens in zip(rows, sequences):
        removed = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            if counts[tokens[start : start + window_size]] > 1:
                removed[start : start + window_size] = [True] * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__getitem__)
            if is_removed
        ]
        deduplicated = join_tokens(
            token for token, is_removed in zip(tokens, removed) if not is_removed
        )
        results.append(
            (
                row[0],
                len(tokens),
                sum(removed),
                [(r[0], r[-1] + 1) for r in runs],
                deduplicated,
            )
        )
    return results


def expected_word_repeats(rows, window_size: int) -> list[tuple]:
    return brute_force_repeats(
        rows, lambda text: tuple(split_words(text)), window_size, " ".join
    )


def expected_byte_repeats(rows, window_size: int) -> list[tuple]:
    return brute_force_repeats(
        rows, lambda text: (text or "").encode(), window_size, bytes
    )


def generate_overlapping_documents(alphabet: list[str], seed: int) -> list[tuple]:
    """Generate overlapping documents from a small alphabet, with long copied and periodic segments."""
    rng = Random(seed)
    source = rng.choices(alphabet, k=300)

    def generate_segment() -> list[str]:
        start = rng.randrange(300)
        length = rng.randrange(1, 60)
        periodic = (source[start : start + rng.randint(1, 3)] * length)[:length]
        return rng.choice(
            [source[start:][:length], rng.choices(alphabet, k=length), periodic]
        )

    return [
        (
            n,
            "".join(
                token for _ in range(rng.randrange(5)) for token in generate_segment()
            ),
        )
        for n in range(150)
    ]


def test_word_dedup_matches_reference_on_edge_cases(documents):
    rows = make_edge_case_documents()
    assert to_multiset(remove_repeated_windows(documents(rows))) == to_multiset(
        expected_word_repeats(rows, 35)
    )


def test_byte_dedup_matches_reference_on_edge_cases(documents):
    rows = make_edge_case_documents()
    assert to_multiset(remove_repeated_bytes(documents(rows))) == to_multiset(
        expected_byte_repeats(rows, 400)
    )


@pytest.mark.parametrize(("window", "bucket_size"), [(14, 1000), (14, 3), (1, 2)])
def test_word_dedup_is_independent_of_bucket_size(documents, window, bucket_size):
    rows = [*generate_overlapping_documents(["a ", "b\n", "b "], seed=1), (-1, "once")]
    result_df = remove_repeated_windows(documents(rows), window, bucket_size)
    assert to_multiset(result_df) == to_multiset(expected_word_repeats(rows, window))


@pytest.mark.parametrize(("min_length", "bucket_size"), [(30, 1000), (30, 3)])
def test_byte_dedup_is_independent_of_bucket_size(documents, min_length, bucket_size):
    rows = generate_overlapping_documents(["a", "\0", "é"], seed=2)
    result_df = remove_repeated_bytes(documents(rows), min_length, bucket_size)
    assert to_multiset(result_df) == to_multiset(
        expected_byte_repeats(rows, min_length)
    )


def test_passage_shared_by_all_documents_does_not_exceed_bucket_size(
    documents, monkeypatch
):
    group_sizes = []
    original_map_groups = arrays.map_groups

    def spy_map_groups(df, keys, *args):
        group_sizes.extend(row["count"] for row in df.groupBy(keys).count().collect())
        return original_map_groups(df, keys, *args)

    monkeypatch.setattr(arrays, "map_groups", spy_map_groups)
    rng = Random(3)
    boilerplate = generate_prose(rng, 60)
    rows = [
        (n, f"{generate_prose(rng, 30)} {boilerplate} {generate_prose(rng, 30)}")
        for n in range(400)
    ]
    assert to_multiset(
        remove_repeated_windows(documents(rows), bucket_size=20)
    ) == to_multiset(expected_word_repeats(rows, 35))
    assert max(group_sizes) <= 20


def test_trimming_preserves_schema_and_utf8_boundaries(documents):
    shared = "0123456789" * 2
    df = documents(
        [(1, f"aé{shared}ño", "es"), (2, f"b©{shared}öl", None), (None, None, "en")]
    )
    trimmed_df = trim_repeated_bytes(df, min_length=15)
    assert trimmed_df.dtypes == df.dtypes
    assert to_multiset(trimmed_df, "doc_id", "text", "lang", "spans") == to_multiset(
        [
            (1, "ao", "es", "extra"),
            (2, "bl", None, "extra"),
            (None, None, "en", "extra"),
        ]
    )


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
def test_handles_empty_input_and_null_text(documents, remove):
    assert remove(documents([])).collect() == []
    assert to_multiset(
        remove(documents([(1, None)])), "doc_id", "n_removed", "spans"
    ) == to_multiset([(1, 0, [])])


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"a", b"ab" * 70]), max_size=30),
    st.integers(1, 400),
)
def test_deep_shallow_sort_matches_builtin_sort(parts, depth):
    text = b"".join(parts)
    starts = np.arange(len(text) + 1)
    ends = np.minimum(starts + depth, len(text))
    order, lcp = suffix_array(np.frombuffer(text, np.uint8), starts, ends)
    expected = sorted(text[start:end] for start, end in zip(starts, ends))
    assert (
        sorted(order) == list(starts) and [text[i : ends[i]] for i in order] == expected
    )
    assert list(lcp) == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(expected)),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
def test_removes_passage_repeated_across_chunks_of_one_document(documents, remove):
    passage = " ".join(f"p{n}" for n in range(120))
    middle = " ".join(f"{n:x}" for n in range(10**6, 17 * 10**5))
    (row,) = remove(documents([(1, f"{passage}\t{middle}\n{passage}")])).collect()
    assert len(middle) > 4 << 20 and len(row.spans) == 2
    assert row[-1] in (middle, f"\t{middle}\n".encode())
