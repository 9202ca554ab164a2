"""Catalogue search by title text and genre patterns, for a single query or a search log.

Title matching is a case-insensitive substring search. Genre patterns are case-sensitive and must
match the entire genre name. An empty pattern list matches every genre, but movies without a genre
are never returned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.functions.patterns import fits, contains_pattern
from cinetill.operators.catalogue import (
    build_genre_sets,
    build_movie_cards,
    filter_tables_by_movies,
)
from cinetill.plans.joins import lookup_join, semi_join, salted_join
from cinetill.plans.lineage import materialize
from cinetill.plans.pattern_join import count_pattern_hits

ANY_GENRE = "%"


def search_movies(
    movies: DataFrame, attributes: DataFrame, text: str, genres: Sequence[str] = ()
) -> DataFrame:
    """Return the movies that match a single search query."""
    patterns = F.lit(list(genres) or [ANY_GENRE]).cast("array<string>")
    genre_matches = attributes.filter(
        (F.col("kind") == "genre") & _matches_any_pattern(patterns, F.col("attr_value"))
    )
    title_matches = movies.filter(
        contains_pattern(F.lower("movietitle"), F.lower(F.lit(text)))
    )
    return semi_join(
        title_matches.select("movieid", "movietitle"), genre_matches, "movieid"
    )


def search_page(
    movies: DataFrame,
    attributes: DataFrame,
    credits: DataFrame,
    people: DataFrame,
    text: str,
    genres: Sequence[str] = (),
    limit: int = 1000,
) -> DataFrame:
    """Return the first ``limit`` search hits, by movie id, as listing cards."""
    hits = materialize(
        search_movies(movies, attributes, text, genres).orderBy("movieid").limit(limit)
    )
    return build_movie_cards(
        hits, *filter_tables_by_movies(hits, attributes, credits), people
    )


def count_search_hits(
    requests: DataFrame, movies: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Return the number of ``hits`` and the lowest matching movie id for each search request.

    Each distinct search text is matched only once, and its hits are aggregated by genre set
    before the requests' genre patterns are applied.
    """
    genre_patterns = F.when(
        F.size("genres") > 0, F.sort_array(F.array_distinct("genres"))
    )
    searches = (
        requests.filter(F.col("kind") == "search")
        .select(
            "event_id",
            F.lower(F.coalesce("search_text", F.lit(""))).alias("pattern"),
            genre_patterns.otherwise(F.lit([ANY_GENRE])).alias("wanted"),
        )
        .distinct()
    )
    query_key = ["pattern", "wanted"]
    queries = materialize(searches.select(query_key).distinct())
    titles = movies.select("movieid", F.lower("movietitle").alias("text")).dropna()
    titles = materialize(titles.join(build_genre_sets(attributes), "movieid"))

    title_patterns = queries.select("pattern").distinct()
    title_hits = materialize(
        count_pattern_hits(title_patterns, titles, "movieid", per="genres")
    )
    query_hits = (
        salted_join(title_hits, queries, "pattern")
        .filter(
            F.exists(
                "genres", lambda genre: _matches_any_pattern(F.col("wanted"), genre)
            )
        )
        .groupBy(query_key)
        .agg(F.sum("hits").alias("hits"), F.min("first_hit").alias("first_movieid"))
    )
    results = lookup_join(searches, query_hits, query_key, "left").fillna({"hits": 0})
    return results.select("event_id", "hits", "first_movieid")


def _matches_any_pattern(patterns: Column, genre: Column) -> Column:
    return F.exists(patterns, lambda pattern: fits(genre, pattern))
