"""Quality rules based on distribution divergence, using only built-in Spark functions.

Each document's character class and common word histograms are compared with its language profile
using Jensen-Shannon distance, which ranges from 0 (identical distributions) to 1 (disjoint).
Character distance detects all-caps text and symbol noise; word distance detects keyword lists and
repeated words.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.llm import corpus
from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize
from cinetill.plans.ranking import top_k

# Character classes other than whitespace and lowercase or caseless letters: uppercase letters,
# digits, prose punctuation, and everything else.
_PROSE_PUNCTUATION = r".,;:'\"()\p{Pd}\p{Pi}\p{Pf}、。，"
_LOWERCASE_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_RARE_CHAR_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", _PROSE_PUNCTUATION)
_SYMBOLS = r"#*$%&|<>"

# Java regex matches listed Latin-1 characters in one lookup, but ranges and categories one by one.
_WHITESPACE_CHARS = r" \t\n\x0B\f\r"
_COMMON_LETTERS = ascii_lowercase + "ßàáâãäåæçèéêëìíîïñòóôõöøùúûü"

_MIN_WORDS = 10
_REPEAT_WINDOW = 5
_MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum allowed distances, and minimum lengths needed for a reliable histogram."""

    char_distance: float = 0.28
    word_distance: float = 0.32
    min_chars: int = 300
    min_words: int = 80


def build_language_profiles(documents: DataFrame, common_words: int = 20) -> DataFrame:
    """Aggregate documents into reference histograms, materialized as one row per ``lang``.

    Returns ``lang, char_counts, common_words, word_counts``; the last word count covers all other
    words. Words are lowercased, and frequency ties are broken lexicographically. Documents without
    a language are grouped under the empty string and have no common words.
    """
    texts = documents.select(_language(), corpus.text().alias("text"))
    counts = _let(_uncommon_chars(), _char_counts)
    class_counts = texts.select("lang", F.posexplode(counts).alias("class", "n"))
    char_histograms = (
        class_counts.groupBy("lang", "class")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("class", "n")))["n"].alias(
                "char_counts"
            )
        )
    )
    words = texts.filter("lang != ''").select(
        "lang", F.explode(_words(F.lower("text"))).alias("word")
    )
    vocabulary = words.groupBy("lang", "word").agg(F.count("*").alias("n"))
    word_histograms = (
        top_k(vocabulary, "lang", [F.desc("n"), "word"], common_words)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "word", "n"))).alias("top"))
        .join(vocabulary.groupBy("lang").agg(F.sum("n").alias("total")), "lang")
        .select(
            "lang",
            F.col("top.word").alias("common_words"),
            _append_other_count(F.col("top.n"), F.col("total")).alias("word_counts"),
        )
    )
    return materialize(char_histograms.join(word_histograms, "lang", "left"))


def apply_quality_rules(
    documents: DataFrame,
    profiles: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics for each row and check them against its language profile.

    ``profiles`` is the output of ``build_language_profiles``. ``word_chars`` counts code points in
    words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` words in five-word windows that occur more than once.
    ``base_failed`` flags texts with fewer than ten words (including null and empty texts) or more
    than 20% repeated words.

    A row is ``kept`` unless ``base_failed`` is true or ``char_distance`` or ``word_distance``
    exceeds its threshold. A distance is null, and passes, if the text or profile is below the
    minimum length or the profile is missing. Duplicate rows get the same result.
    """
    texts = documents.select(corpus.doc_id(), _language(), corpus.text().alias("text"))
    inputs = F.array(_words(F.col("text"))), F.array(_uncommon_chars())
    metrics = F.zip_with(
        *inputs, lambda words, remainder: _compute_metrics(words, remainder, thresholds)
    )
    metrics_df = lookup_join(texts, profiles, "lang", "left").select(
        "doc_id", F.inline(metrics)
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < _MIN_WORDS) | (
        100 * n_repeated > _MAX_REPEAT_PERCENT * n_words
    )
    distance_failed = (F.col("char_distance") > thresholds.char_distance) | (
        F.col("word_distance") > thresholds.word_distance
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return metrics_df.select(
        "doc_id",
        *(F.col(name).cast("long") for name in count_columns),
        base_failed.alias("base_failed"),
        (~base_failed & ~distance_failed.eqNullSafe(True)).alias("kept"),
        "char_distance",
        "word_distance",
    )


def jensen_shannon_distance(
    counts: Column, reference: Column, min_total: int = 1
) -> Column:
    """Return the distance between two count arrays, or null if either sum is below the minimum."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def normalize(histogram: Column) -> Column:
        def divide(total: Column) -> Column:
            return F.when(
                total >= max(min_total, 1), F.transform(histogram, lambda n: n / total)
            )

        return _let(_array_sum(histogram), divide)

    terms = F.zip_with(
        _let(counts, normalize),
        normalize(reference),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.abs(_array_sum(terms)) / 2)


def _compute_metrics(
    words: Column, remainder: Column, thresholds: QualityThresholds
) -> Column:
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    word_distance = jensen_shannon_distance(
        _word_counts(words), F.col("word_counts"), thresholds.min_words
    )

    def build_metrics(char_counts: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            (_array_sum(char_counts) - char_counts[0]).alias("word_chars"),
            _count_matching_chars(remainder, _SYMBOLS).alias("n_symbols"),
            _let(lines, _count_duplicates).alias("n_dup_lines"),
            _let(_window_hashes(words), _count_repeated_words).alias("n_repeat_words"),
            jensen_shannon_distance(
                char_counts, F.col("char_counts"), thresholds.min_chars
            ).alias("char_distance"),
            word_distance.alias("word_distance"),
        )

    return _let(_char_counts(remainder), build_metrics)


def _uncommon_chars() -> Column:
    """Strip spaces and common lowercase letters from the text, leaving few characters to scan."""
    return F.regexp_replace("text", f"[ {_COMMON_LETTERS}]+", "")


def _char_counts(remainder: Column) -> Column:
    """Count whitespace, each rare class, other symbols and lowercase letters, in that order."""
    n_spaces = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" ")))
    classified_chars = "".join(
        [_WHITESPACE_CHARS, _LOWERCASE_LETTERS, *_RARE_CHAR_CLASSES]
    )
    counts = F.array(
        n_spaces + _count_matching_chars(remainder, _WHITESPACE_CHARS),
        *(
            _count_matching_chars(remainder, char_class)
            for char_class in _RARE_CHAR_CLASSES
        ),
        F.length(F.regexp_replace(remainder, f"[{classified_chars}]+", "")),
    )
    return _append_other_count(counts, F.length("text"))


def _word_counts(words: Column) -> Column:
    common_words = F.col("common_words")

    def select_candidates(max_length: Column) -> Column:
        candidates = F.filter(words, lambda word: F.length(word) <= max_length)
        return F.transform(candidates, lambda word: F.lower(word))

    def count_matches(candidates: Column) -> Column:
        return F.transform(
            common_words,
            lambda word: F.size(candidates) - F.size(F.array_remove(candidates, word)),
        )

    max_length = F.array_max(F.transform(common_words, lambda word: F.length(word)))
    return _append_other_count(
        _let(_let(max_length, select_candidates), count_matches), F.size(words)
    )


def _window_hashes(words: Column) -> Column:
    """Compute a 64-bit hash per window by combining hashes of progressively longer n-grams."""

    def combine_hashes(ngrams: Column, step: int) -> Column:
        n_pairs = F.greatest(F.size(ngrams) - step, F.lit(0))
        left = F.slice(ngrams, 1, n_pairs)
        right = F.slice(ngrams, 1 + step, n_pairs)
        return F.zip_with(left, right, lambda first, second: F.xxhash64(first, second))

    hashes, ngram_size = words, 1
    while step := min(ngram_size, _REPEAT_WINDOW - ngram_size):
        hashes = _let(hashes, lambda ngrams: combine_hashes(ngrams, step))
        ngram_size = ngram_size + step
    return hashes


def _count_repeated_words(windows: Column) -> Column:
    """Count words covered by duplicate windows, found by sorting and comparing adjacent hashes."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_entries, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

        return F.filter(sorted_entries, is_duplicate)["start"]

    entries = F.transform(
        windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
    )
    word_ranges = F.transform(
        _let(F.sort_array(entries), find_duplicate_starts),
        lambda i: F.sequence(i, i + _REPEAT_WINDOW - 1),
    )
    return F.when(
        _count_duplicates(windows) > 0, F.size(F.array_distinct(F.flatten(word_ranges)))
    ).otherwise(0)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``; inside a lambda, Spark would recompute it per element."""
    return F.get(F.transform(F.array(value), func), 0)


def _language() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]"), "")


def _count_matching_chars(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _append_other_count(counts: Column, total: Column) -> Column:
    return _let(
        counts.cast("array<long>"),
        lambda known_counts: F.array_append(
            known_counts, (total - _array_sum(known_counts)).cast("long")
        ),
    )
