"""Find related movies by genre overlap, without pairwise movie comparisons.

Movies with the same genres have the same neighbours, so the search runs on distinct genre sets,
each represented by its few newest movies. ``plans.overlaps`` finds each set's nearest neighbours.

The input has the columns ``movieid``, ``year`` and ``genres`` (a sorted, deduplicated array).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize
from cinetill.plans.overlaps import OverlapPredicate, find_nearest_sets
from cinetill.plans.ranking import top_k


def most_related_movies(movies: DataFrame, k: int = 10) -> DataFrame:
    """For every movie, rank the ``k`` newest other movies that have all its genres."""
    related_lists = _build_related_lists(
        movies, k, lambda overlap, size: overlap == size
    )
    return _explode_related_list(related_lists, "most_related_movies").drop("shared")


def related_movies(movies: DataFrame, k: int = 10) -> DataFrame:
    """For every movie, rank ``k`` movies that have at least half of its genres, but not all.

    Matches are selected by number of shared genres, then by year, and listed newest first.
    """
    related_lists = _build_related_lists(
        movies, k, lambda overlap, size: (2 * overlap >= size) & (overlap < size)
    )
    return _explode_related_list(related_lists, "related_movies")


def with_related_lists(movies: DataFrame, *fields: str, k: int = 10) -> DataFrame:
    """Add ``most_related_movies`` and ``related_movies`` as arrays of structs of ``fields``."""

    def project_fields(name: str) -> Column:
        return F.transform(
            name, lambda e: F.struct(*(e["movie"][f].alias(f) for f in fields))
        )

    related_lists = _build_related_lists(
        movies, k, lambda overlap, size: 2 * overlap >= size, fields
    )
    return related_lists.withColumns(
        {n: project_fields(n) for n in ("most_related_movies", "related_movies")}
    )


def _build_related_lists(
    movies: DataFrame,
    k: int,
    is_related: OverlapPredicate,
    fields: tuple[str, ...] = ("year",),
) -> DataFrame:
    """Add both arrays of ``(movie, lacking)`` structs, where ``lacking`` counts missing genres."""
    # Keep k + 1 throughout, since a movie can appear among its own genre set's full matches.
    newest_movies = materialize(_get_newest_per_genre_set(movies, k + 1, fields))
    genre_sets = newest_movies.filter("movie.movieid = set_id").select(
        "set_id", "genres", "movie.age"
    )
    is_full_match = F.col("has_all")
    group_keys = ["genres", "has_all"]
    nearest_sets = find_nearest_sets(genre_sets, k + 1, is_related).withColumn(
        "has_all", F.col("lacking") == 0
    )
    candidates = lookup_join(
        nearest_sets, newest_movies.select("set_id", "movie"), "set_id"
    )
    top_candidates = top_k(
        candidates, group_keys, ["lacking", "movie.age", "movie.movieid"], k + 1
    )

    def collect_newest_first(condition: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("movie", "lacking")))
        )

    matches_by_set = top_candidates.groupBy("genres").agg(
        collect_newest_first(is_full_match).alias("with_all"),
        collect_newest_first(~is_full_match & (F.col("place") <= k)).alias("with_some"),
    )
    other_movies = F.filter(
        "with_all", lambda entry: entry["movie"]["movieid"] != F.col("movieid")
    )
    return lookup_join(movies, matches_by_set, "genres", "left").select(
        *movies.columns,
        F.coalesce(F.slice(other_movies, 1, k), F.array()).alias("most_related_movies"),
        F.coalesce("with_some", F.array()).alias("related_movies"),
    )


def _get_newest_per_genre_set(
    movies: DataFrame, n: int, fields: tuple[str, ...]
) -> DataFrame:
    """Return the ``n`` newest movies per genre set, using the newest movie's id as ``set_id``."""
    age = F.coalesce(-F.col("year"), F.lit(1)).alias("age")
    sort_keys = ["movie.age", "movie.movieid"]
    movie_structs = movies.filter(F.size("genres") > 0).select(
        "genres", F.struct(age, "movieid", *fields).alias("movie")
    )
    set_id = F.first("movie.movieid").over(
        Window.partitionBy("genres").orderBy("place")
    )
    return top_k(movie_structs, "genres", sort_keys, n).select(
        "genres", "movie", set_id.alias("set_id")
    )


def _explode_related_list(related_lists: DataFrame, name: str) -> DataFrame:
    return related_lists.select(
        "movieid", "genres", F.posexplode(name).alias("index", "entry")
    ).select(
        "movieid",
        (F.col("index") + 1).alias("place"),
        F.col("entry.movie.movieid").alias("related_movieid"),
        F.col("entry.movie.year").alias("related_year"),
        (F.size("genres") - F.col("entry.lacking")).alias("shared"),
    )
