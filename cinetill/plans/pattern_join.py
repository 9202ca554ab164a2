"""Match wildcard patterns against texts without a cross join.

A text can only match a pattern if it contains all of the pattern's literal segments. Each pattern
is therefore joined to the texts on its rarest n-gram, and only those candidates are checked. A
wildcard-only pattern just requires a minimum length, so it is resolved from counts per text length.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetill.functions.patterns import split_on_wildcards, contains_pattern
from cinetill.plans.joins import lookup_join, semi_join, salted_join
from cinetill.plans.lineage import materialize

# Each pattern uses the largest size that fits in its longest literal segment.
NGRAM_SIZES = (1, 2, 4, 8)


def count_pattern_hits(
    patterns: DataFrame, texts: DataFrame, id_col: str, per: str
) -> DataFrame:
    """Count the ``hits`` of each distinct ``pattern`` in ``text``, grouped by the column ``per``.

    ``first_hit`` is the lowest matching ``id_col`` value. Groups with no matches are omitted.
    """
    has_literal = F.col("pattern").rlike("[^%_]")
    hit_aggs = [F.count("*").alias("hits"), F.min(id_col).alias("first_hit")]
    ngram_matches = _ngram_join(patterns.filter(has_literal), texts, id_col).groupBy(
        "pattern", per
    )

    texts_by_length = texts.dropna(subset="text").groupBy(
        per, F.length("text").alias("length")
    )
    length_window = Window.partitionBy(per).orderBy(F.desc("length"))
    cumulative_hits = texts_by_length.agg(*hit_aggs).select(
        per,
        F.sum("hits").over(length_window).alias("hits"),
        F.min("first_hit").over(length_window).alias("first_hit"),
        F.sequence(
            F.lead("length", default=-1).over(length_window) + 1, "length"
        ).alias("least"),
    )
    min_length = F.length(F.replace("pattern", F.lit("%"))).alias("least")
    length_matches = salted_join(
        cumulative_hits.withColumn("least", F.explode("least")),
        patterns.filter(~has_literal).select("pattern", min_length),
        "least",
    )
    return ngram_matches.agg(*hit_aggs).unionByName(length_matches.drop("least"))


def _ngram_join(patterns: DataFrame, texts: DataFrame, id_col: str) -> DataFrame:
    """Join each pattern to the texts that contain it. Patterns must have a literal character."""
    literals = split_on_wildcards(F.col("pattern"))
    max_length = F.array_max(F.transform(literals, lambda literal: F.length(literal)))
    ngram_size = F.array_max(
        F.filter(F.lit(list(NGRAM_SIZES)), lambda size: size <= max_length)
    )
    pattern_literals = patterns.select(
        "pattern", ngram_size.alias("size"), F.explode(literals).alias("run")
    )
    pattern_ngrams = pattern_literals.select(
        "pattern", _explode_ngrams(F.col("run"), [F.col("size")])
    )
    text_ngrams = texts.select(
        id_col, _explode_ngrams(F.col("text"), map(F.lit, NGRAM_SIZES))
    )

    postings = materialize(semi_join(text_ngrams, pattern_ngrams, "gram"))
    rarest_ngrams = (
        lookup_join(pattern_ngrams, postings.groupBy("gram").count(), "gram", "left")
        .groupBy("pattern")
        .agg(F.min(F.struct("count", "gram"))["gram"].alias("gram"))
    )
    candidates = salted_join(postings, materialize(rarest_ngrams), "gram").drop("gram")
    return lookup_join(candidates, texts, id_col).filter(
        contains_pattern(F.col("text"), F.col("pattern"))
    )


def _explode_ngrams(text: Column, sizes: Iterable[Column]) -> Column:
    """Explode text into its distinct n-grams of the given sizes, in time linear in its length."""
    lookaheads = [F.format_string("(?s)(?=(.{%d}))", size) for size in sizes]
    ngrams = F.concat(
        *(F.regexp_extract_all(text, lookahead) for lookahead in lookaheads)
    )
    return F.explode(F.array_distinct(ngrams)).alias("gram")
