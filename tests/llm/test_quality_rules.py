"""Test that quality rule metrics match a pure-Python reference and that junk text is rejected."""

import math
import unicodedata
from collections import Counter
from random import Random

import pytest

from cinetill.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    build_language_profiles,
)
from tests.llm.corpora import make_edge_case_documents, generate_prose, split_words
from tests.support import to_multiset, get_physical_plan

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_counts(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + n
        for start, w in enumerate(windows)
        if window_counts[w] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def char_class(character: str) -> str:
    if not split_words(character):
        return "blank"
    category = "Pd" if character in ".,;:'\"()" else unicodedata.category(character)
    classes = {
        "small": ("Ll", "Lo", "Lm", "M"),
        "capital": ("Lu", "Lt"),
        "digit": ("N",),
    }
    classes["mark"] = ("Pd", "Pi", "Pf")
    return next(
        (name for name, prefixes in classes.items() if category.startswith(prefixes)),
        "other",
    )


def distance(left: Counter, right: Counter) -> float:
    def entropy(probabilities) -> float:
        return -sum(prob * math.log2(prob) for prob in probabilities if prob)

    p, q = (
        [counts[key] / counts.total() for key in left | right]
        for counts in (left, right)
    )
    mixture = [(a + b) / 2 for a, b in zip(p, q)]
    return math.sqrt(entropy(mixture) - (entropy(p) + entropy(q)) / 2)


def test_counts_and_distances_match_reference_on_edge_cases(documents):
    rows = make_edge_case_documents()
    df = documents(rows)
    thresholds = QualityThresholds(min_chars=20, min_words=5)
    report_df = apply_quality_rules(
        df, build_language_profiles(df, common_words=7), thresholds
    )
    verdicts = report_df.collect()
    assert "Python" not in get_physical_plan(report_df)
    assert to_multiset(
        [row[name] for name in ("doc_id", *BASE_COLUMNS)] for row in verdicts
    ) == to_multiset((doc_id, *base_counts(text or "")) for doc_id, text, _ in rows)
    assert all(
        row.kept is not None and not (row.kept and row.base_failed) for row in verdicts
    )

    english_docs = [(doc_id, text or "") for doc_id, text, lang in rows if lang == "en"]
    word_counts = Counter(
        word for _, text in english_docs for word in split_words(text.lower())
    )
    common_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[:7]
    metrics = {
        "char_distance": (20, lambda text: Counter(map(char_class, text))),
        "word_distance": (
            5,
            lambda t: Counter(w * (w in common_words) for w in split_words(t.lower())),
        ),
    }
    for name, (min_count, build_histogram) in metrics.items():
        doc_histograms = [
            (doc_id, build_histogram(text)) for doc_id, text in english_docs
        ]
        language_histogram = sum((counts for _, counts in doc_histograms), Counter())
        actual = [(row.doc_id, row[name]) for row in verdicts]
        for doc_id, counts in doc_histograms:
            expected = (
                pytest.approx(distance(counts, language_histogram))
                if counts.total() >= min_count
                else None
            )
            assert (doc_id, expected) in actual


def test_language_profile_rejects_junk_but_exempts_short_texts(documents):
    rng = Random(1)
    profiles = build_language_profiles(
        documents([(n, generate_prose(rng, 300), "en") for n in range(50)])
    )
    words = split_words(generate_prose(rng, 200))
    # Synthetic examples of low-quality text.
    junk = [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(w for w in words if len(w) > 4),
    ]
    clean = [
        *(generate_prose(rng, n) for n in range(12, 900, 25)),
        generate_prose(rng, 15).upper(),
    ]
    rows = [(n, text, "en") for n, text in enumerate(junk + clean)] + [
        (99, junk[0], "unheard of")
    ]
    verdicts_df = apply_quality_rules(
        documents(rows), profiles, QualityThresholds(min_words=50)
    )
    assert to_multiset(
        verdicts_df.filter("not kept"), "doc_id", "base_failed"
    ) == to_multiset(zip(range(3), [False] * 3))


def test_empty_input_returns_no_rows(documents):
    assert (
        apply_quality_rules(
            documents([]), build_language_profiles(documents([]))
        ).collect()
        == []
    )
