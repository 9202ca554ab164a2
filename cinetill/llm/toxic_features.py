"""Dense toxicity features: lexicon densities, second-person pronouns, all caps and obfuscation."""

from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinetill.llm.arrays import Ragged
from cinetill.llm.words import Words

# Seed list of common insults, matched regardless of the training labels.
INSULTS = "bastard dumb fool idiot imbecile jerk loser moron scum stupid".split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself you're u ur
    du dich dir dein deine
    tu toi vous votre
    tú usted ustedes vosotros
""".split()
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")
_PUNCTUATION = punctuation + "¡¿«»“”„"
_OBFUSCATION_PATTERN = r"\pL[\d@$*#!]+\pL|\pL[._-]\pL[._-]\pL"

# Minimum lift (observed over expected count in toxic texts) for each lexicon tier. The per-text
# count is capped below the first threshold, so a single text cannot add a term by repeating it.
TIER_THRESHOLDS = (6, 12, 32)
MAX_TERM_COUNT_PER_TEXT = 5
STEM_LENGTHS = (3, 4, 5)
# A lexicon word targets the reader if a second-person pronoun is within this many words.
PROXIMITY_WINDOW = 4


@dataclass(frozen=True)
class Lexicon:
    """Terms (words and stems such as ``idio 4``) and the number of tier thresholds each meets."""

    terms: pa.Array
    tiers: np.ndarray

    def tiers_of(self, terms: pa.Array) -> np.ndarray:
        indices = pc.index_in(terms, value_set=self.terms).fill_null(-1)
        return np.append(self.tiers, 0)[indices.to_numpy()]


class WordIndex:
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed only once."""

    def __init__(self, strings: pa.Array):
        self.words = Words(Ragged.of_texts(strings))
        self.numbers, vocabulary = self.words.numbered()
        self.written = vocabulary.view(pa.string())
        trimmed = Ragged.of_texts(
            pc.utf8_trim(pc.utf8_lower(self.written), _PUNCTUATION)
        )
        normalized = np.frombuffer(
            trimmed.values.tobytes().translate(_LEETSPEAK_TABLE), np.uint8
        )
        self.plain = Ragged(normalized, trimmed.bounds).to_binaries().view(pa.string())
        prefixes = (
            pc.utf8_slice_codeunits(self.plain, 0, length) for length in STEM_LENGTHS
        )
        self.stems = [
            pc.binary_join_element_wise(prefix, str(length), " ")
            for prefix, length in zip(prefixes, STEM_LENGTHS)
        ]

    def places(self, mask: np.ndarray | pa.Array) -> np.ndarray:
        """Return the positions of words whose vocabulary entry is selected by ``mask``."""
        return np.flatnonzero(np.asarray(mask)[self.numbers])

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the sorted word ``positions`` fall in each text."""
        return np.diff(np.searchsorted(positions, self.words.bounds))


def count_term_occurrences(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return terms and their occurrence counts, capped at ``MAX_TERM_COUNT_PER_TEXT`` per text."""
    index = WordIndex(strings)
    text_indices = index.words.per_text(index.numbers).owners()
    encoded_terms = [terms.dictionary_encode() for terms in (index.plain, *index.stems)]
    counts = []
    for encoded in encoded_terms:
        keys = np.sort(text_indices << 32 | encoded.indices.to_numpy()[index.numbers])
        excess_indices = np.flatnonzero(
            keys[MAX_TERM_COUNT_PER_TEXT:] == keys[:-MAX_TERM_COUNT_PER_TEXT]
        )
        counts.append(np.bincount(np.delete(keys, excess_indices) & 0xFFFFFFFF))
    return pa.concat_arrays(
        [encoded.dictionary for encoded in encoded_terms]
    ), np.concatenate(counts)


def features(lexicon: Lexicon, strings: pa.Array) -> pa.Array:
    """Build each text's feature vector: its ``word_counts`` followed by their densities."""
    counts = np.column_stack(list(word_counts(lexicon, strings).values()))
    densities = counts[:, 1:] / np.maximum(counts[:, :1], 1)
    return Ragged.of_matrix(np.hstack([counts, densities])).to_lists()


def word_counts(lexicon: Lexicon, strings: pa.Array) -> dict[str, np.ndarray]:
    """Return each text's total word count and its word count for each feature category."""
    index = WordIndex(strings)
    normalized_words = index.plain
    raw_words = index.written
    tiers = lexicon.tiers_of(normalized_words)
    stem_tiers = np.max([lexicon.tiers_of(stems) for stems in index.stems], axis=0)
    is_insult = np.asarray(pc.is_in(normalized_words, pa.array(INSULTS)))
    is_obfuscated = np.asarray(
        pc.match_substring_regex(raw_words, _OBFUSCATION_PATTERN)
    )
    is_offensive = is_insult | (tiers > 0)
    masks = {
        **{
            f"words_from_lift_{lift}": tiers > n
            for n, lift in enumerate(TIER_THRESHOLDS)
        },
        **{
            f"stems_from_lift_{lift}": stem_tiers > n
            for n, lift in enumerate(TIER_THRESHOLDS)
        },
        "insults": is_insult,
        "disguised": is_obfuscated,
        "disguised_offence": is_obfuscated & is_offensive,
        "capitals": pc.utf8_is_upper(raw_words),
        "exclamations": pc.match_substring_regex(raw_words, r"[!?]"),
        "heavy_punctuation": pc.match_substring_regex(raw_words, r"[[:punct:]]{2}"),
        "second_person": pc.is_in(normalized_words, pa.array(SECOND_PERSON)),
    }
    matches = {name: index.places(mask) for name, mask in masks.items()}
    matches["aimed"] = _filter_by_proximity(
        index.words, index.places(is_offensive), matches["second_person"]
    )
    counts = {name: index.count(positions) for name, positions in matches.items()}
    return {"words": index.words.counts, **counts}


def _filter_by_proximity(
    words: Words, positions: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    """Keep the positions within ``PROXIMITY_WINDOW`` words of an anchor in the same text."""
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    window_starts = np.maximum(positions - PROXIMITY_WINDOW, words.bounds[text_indices])
    window_ends = np.minimum(
        positions + PROXIMITY_WINDOW + 1, words.bounds[text_indices + 1]
    )
    return positions[
        np.searchsorted(anchors, window_ends) > np.searchsorted(anchors, window_starts)
    ]
