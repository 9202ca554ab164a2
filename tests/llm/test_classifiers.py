"""Test the quality and toxicity classifiers for held-out accuracy and label leakage."""

from functools import partial
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from cinetill.llm import toxic_features
from cinetill.llm.additive_model import fit_additive_model
from cinetill.llm.labels import HoldOut, report, training_sample
from cinetill.llm.quality_classifier import fit_quality, extract_text_features
from cinetill.llm.toxicity import fit_toxicity
from tests.llm.corpora import make_edge_case_documents, generate_prose
from tests.support import to_multiset

LABELS = "doc_id bigint, quality int, toxic int"
HOLD_OUT = HoldOut(modulus=3, remainder=1)
FITS = {"quality": fit_quality, "toxic": partial(fit_toxicity, trees=6)}


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % 3 == 1


def make_labelled_corpus() -> tuple[list[tuple], dict[int, dict[str, int]]]:
    """Generate documents and labels, corrupting some texts and adding synthetic insults to some."""
    rng, rows, labels = Random(1), [], {}
    corruptions = [
        str.upper,
        lambda word: f"{word}###",
        lambda word: f"{word} {word} {word}",
    ]
    for doc_id in range(1000, 1900):
        words = generate_prose(rng, rng.randint(15, 200)).split()
        labels[doc_id] = {
            "quality": int(rng.random() < 0.8),
            "toxic": int(rng.random() < 0.2),
        }
        for _ in range(rng.randint(2, 4) * labels[doc_id]["toxic"]):
            toxic_word = rng.choice(["id1ot", f"grumb{rng.randrange(999)}", "blorp"])
            words.insert(rng.randrange(len(words)), toxic_word)
        transform = str if labels[doc_id]["quality"] else rng.choice(corruptions)
        rows.append((doc_id, " ".join(map(transform, words))))
    return rows, labels


@pytest.mark.parametrize("target", FITS)
def test_accuracy_is_unaffected_by_flipped_held_out_labels(frame, documents, target):
    rows, true_labels = make_labelled_corpus()
    label_rows = [
        (n, *(label ^ is_held_out(n) for label in labels.values()))
        for n, labels in true_labels.items()
    ]
    docs = documents(rows + make_edge_case_documents())
    model = FITS[target](
        docs,
        frame(LABELS, [*label_rows, *label_rows[:9], (None, 1, 1), (2,)]),
        HOLD_OUT,
    )
    scored = report(model.score(docs), HOLD_OUT).collect()

    assert to_multiset([row.doc_id] for row in scored) == to_multiset(docs, "doc_id")
    for row in scored:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        assert row.held_out == is_held_out(row.doc_id)
    held_out_rows = [
        row for row in scored if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean(
            [row.predicted == true_labels[row.doc_id][target] for row in held_out_rows]
        )
        > 0.97
    )
    assert (
        np.mean(
            [
                (row.score - true_labels[row.doc_id][target]) ** 2
                for row in held_out_rows
            ]
        )
        < 0.02
    )
    blank_scores = model.score(documents([(1, None), (None, ""), (1, None)]))
    assert list(to_multiset(blank_scores, "score").values()) == [3]


@pytest.mark.parametrize("target", FITS)
def test_fit_handles_empty_and_single_class_labels(frame, documents, target):
    docs = documents([(1, "a text")])
    assert not is_held_out(1)
    untrained_model = FITS[target](documents([]), frame(LABELS, []), HOLD_OUT)
    assert untrained_model.score(documents([])).collect() == []
    assert (untrained_model.score(docs).first().score >= 0.5) == (target == "quality")
    single_class_model = FITS[target](docs, frame(LABELS, [(1, 1, 1)]), HOLD_OUT)
    assert single_class_model.score(docs).first().score > 0.5


def test_training_sample_is_bounded_and_handles_conflicting_and_invalid_labels(
    frame, documents
):
    docs = documents(
        [(1, "b"), (1, "a"), (1, "a"), *((n, None) for n in range(100, 200))]
    )
    edge_case_labels = frame(
        LABELS, [(1, 0), (1, 1), (100, None), (101, 7), (None, 1), (999, 1)]
    )
    assert to_multiset(
        training_sample(docs, edge_case_labels, "quality", HOLD_OUT, 10)
    ) == to_multiset([("a", 1)])
    many_labels = frame(LABELS, [(n, 0) for n in range(100, 5000)])
    assert to_multiset(training_sample(docs, many_labels, "quality", HOLD_OUT, 10)) == {
        ("", 0): 10
    }


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(1).normal(size=(3000, 4))
    labels = (features[:, 0] * features[:, 2] > 0).astype(float)

    def compute_accuracy(pairs: int) -> float:
        model = fit_additive_model(features[:2000], labels[:2000], pairs=pairs)
        return np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:])

    assert compute_accuracy(pairs=0) < 0.6 and compute_accuracy(pairs=1) > 0.95


def test_quality_features_match_hand_computed_values():
    features = extract_text_features(pa.array(["", "Go go go\nx 12#\n\nx 12#\n", " "]))
    assert all(values[0] == values[2] == 0 for values in features.values())
    expected = {
        "words": 7,
        "digits": 4 / 22,
        "symbols": 2 / 22,
        "distinct_words": 4 / 7,
    }
    expected |= {"stutters": 1 / 7, "lines": 3 / 7, "repeated_lines": 1 / 3}
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)


def test_insult_counts_as_targeted_only_near_second_person_pronoun():
    texts = ["You are an 1d1ot!", "you see one two three four idiots, idiot", "you", ""]
    empty_lexicon = toxic_features.Lexicon(pa.array([], pa.string()), np.empty(0, int))
    counts = toxic_features.word_counts(empty_lexicon, pa.array(texts))
    assert [
        counts[feature].tolist()
        for feature in ("insults", "aimed", "disguised_offence")
    ] == [
        [1, 1, 0, 0],
        [1, 0, 0, 0],
        [1, 0, 0, 0],
    ]
