"""Document quality scoring with a generalised additive model over surface text features.

The features are language-agnostic statistics on characters, words, lines and repetition. Spark
computes them for a bounded sample of labelled documents, and the model's lookup tables (a few
kilobytes) are fitted to that sample. Scoring the corpus takes one pass and no shuffle.
"""

from dataclasses import dataclass
from functools import partial
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.llm import arrays, corpus
from cinetill.llm.additive_model import AdditiveModel, fit_additive_model
from cinetill.llm.arrays import Ragged
from cinetill.llm.labels import HoldOut, training_sample
from cinetill.llm.words import Words, chain, rolling_reduce

# Each byte class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "capitals": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`|~{}[]",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_LOOKUP = bytes(
    sum(
        class_id
        for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), 1)
        if byte in class_bytes
    )
    for byte in range(256)
)
_PHRASE_WORDS = 4


@dataclass(frozen=True)
class QualityModel:
    tables: AdditiveModel

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of good quality, for every input row.

        The score depends only on the text, so identical texts and duplicate rows score the same.
        A null text is scored as an empty one, whose features are all zero.
        """
        return documents.select(corpus.doc_id(), self._probability().alias("score"))

    def keep_good(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``min_score``, preserving all columns."""
        return documents.filter(self._probability() >= min_score)

    def _probability(self) -> Column:
        return arrays.map_texts(
            partial(_predict_probabilities, self.tables), "double", corpus.text()
        )


def fit_quality(
    documents: DataFrame, labels: DataFrame, hold_out: HoldOut, max_rows: int = 100_000
) -> QualityModel:
    """Fit a model to ``labels.quality`` on at most ``max_rows`` documents; see ``training_sample``.

    If the labels have only one class, every text gets the same score, on that class's side of 0.5.
    With no labels, every text scores 0.5.
    """
    features = arrays.map_texts(_feature_lists, "array<double>", F.col("text"))
    sample = training_sample(documents, labels, "quality", hold_out, max_rows)
    rows = sample.select(
        F.array_append(features, F.col("label").cast("double"))
    ).toArrow()[0]
    column_count = len(extract_text_features(pa.array([""]))) + 1
    examples = rows.combine_chunks().flatten().to_numpy().reshape(-1, column_count)
    examples = np.asfortranarray(examples[np.lexsort(examples.T)])
    return QualityModel(fit_additive_model(examples[:, :-1], examples[:, -1]))


def extract_text_features(strings: pa.Array) -> dict[str, np.ndarray]:
    """Compute all features for a batch of texts, keyed by feature name."""
    texts = Ragged.of_texts(strings)
    words = Words(texts)
    hashes = words.hashes()
    lengths = words.ends - words.begins

    def per_word(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(words.counts, 1)

    def mean(values: np.ndarray) -> np.ndarray:
        return per_word(words.per_text(values).sums())

    bigrams = words.window_starts(2)
    phrases = words.window_starts(_PHRASE_WORDS)
    adjacent_repeats = Ragged(
        hashes[bigrams.values] == hashes[bigrams.values + 1], bigrams.bounds
    )
    phrases = Ragged(
        rolling_reduce(chain, hashes, _PHRASE_WORDS)[phrases.values], phrases.bounds
    )
    lines = _line_hashes(words, hashes)
    return {
        "words": words.counts,
        **_byte_class_ratios(texts),
        "word_length": mean(lengths),
        "short_words": mean(lengths <= 3),
        "long_words": mean(lengths > 20),
        "distinct_words": per_word(arrays.distinct(words.per_text(hashes)).lengths),
        "stutters": per_word(adjacent_repeats.sums()),
        "repeated_phrases": per_word(_count_duplicates(phrases)),
        "lines": per_word(lines.lengths),
        "repeated_lines": _count_duplicates(lines) / np.maximum(lines.lengths, 1),
    }


def _feature_matrix(strings: pa.Array) -> np.ndarray:
    return np.column_stack(list(extract_text_features(strings).values()))


def _predict_probabilities(tables: AdditiveModel, strings: pa.Array) -> pa.Array:
    return pa.array(tables.probabilities(_feature_matrix(strings)))


def _feature_lists(strings: pa.Array) -> pa.Array:
    return Ragged.of_matrix(_feature_matrix(strings)).to_lists()


def _byte_class_ratios(texts: Ragged) -> dict[str, np.ndarray]:
    class_ids = np.frombuffer(
        texts.values.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8
    )
    positions = np.flatnonzero(class_ids != 0)
    return {
        name: np.diff(
            np.searchsorted(positions[class_ids[positions] == class_id], texts.bounds)
        )
        / np.maximum(texts.lengths, 1)
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    }


def _line_hashes(words: Words, hashes: np.ndarray) -> Ragged:
    """Hash each line by summing its word hashes, skipping lines without words."""
    line_breaks = np.searchsorted(
        words.begins, np.flatnonzero(words.texts.values == ord("\n"))
    )
    line_starts = np.union1d(line_breaks, words.bounds)[:-1]
    return Ragged(
        np.add.reduceat(hashes, line_starts), np.searchsorted(line_starts, words.bounds)
    )


def _count_duplicates(rows: Ragged) -> np.ndarray:
    return rows.lengths - arrays.distinct(rows).lengths
