"""Test classifier features and scores against pure-Python reference implementations."""

import math
import re
from bisect import bisect_left
from functools import cache
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest

from cinetill.llm import toxic_features
from cinetill.llm.quality_classifier import fit_quality, extract_text_features
from cinetill.llm.toxicity import fit_toxicity
from tests.llm.corpora import make_edge_case_documents, split_words
from tests.llm.test_classifiers import HOLD_OUT, LABELS, make_labelled_corpus

# Synthetic examples of abusive text.
TOXIC_TEXTS = [
    "YOU are an 1d1ot!!",
    "du f.o.o.l, so $tupid?! «Blorp» grumb7",
    "jerk a b c d you",
]


def quality_features(text: str) -> list[float]:
    data = text.encode()
    words = [word.encode() for word in split_words(text)]
    lines = [
        tuple(sorted(split_words(line)))
        for line in text.split("\n")
        if split_words(line)
    ]
    ngrams = [tuple(words[n : n + 4]) for n in range(len(words) - 3)]
    patterns = rb"[A-Z] [0-9] [.,;:] [!?] [][#$%&*+<=>@\\^_`|~{}] [\x80-\xff]".split()
    per_word_counts = [
        sum(map(len, words)),
        sum(len(word) <= 3 for word in words),
        sum(len(word) > 20 for word in words),
        len(set(words)),
        sum(left == right for left, right in pairwise(words)),
        len(ngrams) - len(set(ngrams)),
        len(lines),
    ]
    return [
        len(words),
        *(len(re.findall(pattern, data)) / max(len(data), 1) for pattern in patterns),
        *(count / max(len(words), 1) for count in per_word_counts),
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]


def toxicity_features(tiers: dict[str, int], text: str) -> list[float]:
    @cache
    def get_word_flags(word: str) -> list[bool]:
        stripped = word.replace("İ", "i").lower().strip(punctuation + "¡¿«»“”„")
        normalized = stripped.translate(str.maketrans("013457@$", "oieastas"))
        tier = tiers.get(normalized, 0)
        stem_tier = max(tiers.get(f"{normalized[:n]} {n}", 0) for n in (3, 4, 5))
        shape = "".join("a" if character.isalpha() else character for character in word)
        is_obfuscated = bool(re.search(r"a[0-9@$*#!]+a|a[._-]a[._-]a", shape))
        is_insult = normalized in toxic_features.INSULTS
        return [
            *(level > n for level in (tier, stem_tier) for n in range(3)),
            *(
                is_insult,
                is_obfuscated,
                is_obfuscated and (is_insult or tier > 0),
                word.isupper(),
            ),
            "!" in word or "?" in word,
            any(a in punctuation and b in punctuation for a, b in pairwise(word)),
            normalized in toxic_features.SECOND_PERSON,
        ]

    flags = [get_word_flags(word) for word in split_words(text)]
    offensive_positions = [
        n for n, word_flags in enumerate(flags) if word_flags[0] or word_flags[6]
    ]
    targeted_count = sum(
        any(neighbour[-1] for neighbour in flags[max(n - 4, 0) : n + 5])
        for n in offensive_positions
    )
    counts = [
        *(sum(word_flags[i] for word_flags in flags) for i in range(13)),
        targeted_count,
    ]
    return [len(flags), *counts, *(count / max(len(flags), 1) for count in counts)]


def evaluate_tree(debug_string: str, features: list[float]) -> float:
    """Evaluate a tree from its Spark debug string, skipping branches whose condition is false."""
    skip_indent = math.inf
    for indent, rule in re.findall(r"(?m)^( +)(.*)", debug_string):
        if len(indent) > skip_indent:
            continue
        if rule.startswith("Predict"):
            return float(rule.split()[1])
        feature, operator, threshold = re.search(
            r"feature (\d+) (\S+) (\S+)\)", rule
        ).groups()
        condition_met = (features[int(feature)] <= float(threshold)) == (
            operator == "<="
        )
        skip_indent = math.inf if condition_met else len(indent)
    raise AssertionError("The walk reached no leaf.")


@pytest.fixture
def fitted(frame, documents):
    """Provide a function that fits a model and returns it with sample texts and their scores."""

    def fit_and_score(fit_model, **options):
        rows, labels_by_id = make_labelled_corpus()
        labels_df = frame(
            LABELS,
            [(doc_id, *labels.values()) for doc_id, labels in labels_by_id.items()],
        )
        model = fit_model(documents(rows), labels_df, HOLD_OUT, **options)
        texts = [
            *(row[1] or "" for row in rows[:150] + make_edge_case_documents()),
            *TOXIC_TEXTS,
        ]
        scores = sorted(model.score(documents(list(enumerate(texts)))).collect())
        return model, texts, [score for _, score in scores]

    return fit_and_score


def test_quality_scores_are_sums_of_table_entries(fitted):
    model, texts, scores = fitted(fit_quality)
    actual_features = zip(*extract_text_features(pa.array(texts)).values())
    for features, vectorised, score in zip(
        map(quality_features, texts), actual_features, scores
    ):
        log_odds = model.tables.intercept
        for term in model.tables.terms:
            bin_indices = (
                bisect_left(edges, features[n])
                for n, edges in zip(term.features, term.edges)
            )
            log_odds += term.table[tuple(bin_indices)]
        assert list(vectorised) == features
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_toxicity_scores_are_calibrated_sums_of_tree_predictions(fitted):
    model, texts, scores = fitted(fit_toxicity, trees=4)
    tiers = dict(zip(model.lexicon.terms.to_pylist(), model.lexicon.tiers.tolist()))
    trees = list(
        zip(model.trees.treeWeights, (tree.toDebugString for tree in model.trees.trees))
    )
    calibration_curve = (
        model.calibration.boundaries.toArray(),
        model.calibration.predictions.toArray(),
    )
    actual_features = toxic_features.features(
        model.lexicon, pa.array(texts)
    ).to_pylist()
    assert "blorp" in tiers
    for text, vectorised, score in zip(texts, actual_features, scores):
        features = toxicity_features(tiers, text)
        margin = sum(weight * evaluate_tree(tree, features) for weight, tree in trees)
        assert vectorised == features
        assert score == pytest.approx(
            np.interp(1 / (1 + math.exp(-2 * margin)), *calibration_curve), abs=1e-6
        )
