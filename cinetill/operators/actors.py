"""Actor analytics: frequent actors and debuts per genre, co-stars, and degrees of separation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.functions.titles import start_year
from cinetill.operators.catalogue import build_genre_sets
from cinetill.plans.graphs import compute_shortest_distances
from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize
from cinetill.plans.pairs import find_repeated_pairs
from cinetill.plans.ranking import top_k


def select_role_credits(credits: DataFrame, role: str) -> DataFrame:
    """Select the distinct ``(movieid, <role>id)`` pairs for "actor" or "director"."""
    role_credits = credits.filter(F.col("kind") == role)
    return role_credits.select(
        "movieid", F.col("personid").alias(f"{role}id")
    ).distinct()


def count_actor_movies_by_genre(
    credits: DataFrame,
    people: DataFrame,
    movies: DataFrame,
    attributes: DataFrame,
    count_threshold: int = 4,
) -> DataFrame:
    """Count movies per genre and actor as ``num``, keeping counts above ``count_threshold``."""
    frequent_actors = _find_frequent_actors(
        _join_actor_movies(credits, movies, attributes), people, count_threshold
    )
    return frequent_actors.select("genre", "actorid", "actor", "num")


def top_actors(
    credits: DataFrame,
    people: DataFrame,
    movies: DataFrame,
    attributes: DataFrame,
    genre: str | None = None,
    count_threshold: int = 4,
) -> DataFrame:
    """List the frequent actors in one or all genres, with one row per debut film and its director.

    An actor's debut films are all those of their earliest year within the genre.
    """
    if genre is not None:
        attributes = attributes.filter(F.col("attr_value") == genre)
    actor_movies = _join_actor_movies(credits, movies, attributes)
    frequent_actors = _find_frequent_actors(actor_movies, people, count_threshold)
    debut_year_movies = lookup_join(
        actor_movies.withColumnRenamed("year", "debut"),
        frequent_actors,
        ["actorid", "debut"],
    )
    debuts = debut_year_movies.filter(F.array_contains("genres", F.col("genre")))
    films = movies.select("movieid", F.col("movietitle").alias("film"), "year_text")
    directors = lookup_join(
        select_role_credits(credits, "director"),
        _select_person_names(people, "director"),
        "directorid",
    )
    key_columns = ["genre", "actorid", "movieid", "directorid"]
    return lookup_join(
        debuts, lookup_join(directors, films, "movieid"), "movieid"
    ).select(*key_columns, "actor", "num", "debut", "film", "director", "year_text")


def top_actors_page(top_actor_rows: DataFrame, n: int = 10) -> DataFrame:
    """Keep each genre's first ``n`` rows of ``top_actors``, which may be fewer than n actors."""
    return top_k(
        top_actor_rows, "genre", [F.desc("num"), "actorid", "movieid", "directorid"], n
    )


def conflicting_roles(credits: DataFrame) -> DataFrame:
    """Find actors who are credited in one movie under several character names."""
    return (
        credits.filter(F.col("kind") == "actor")
        .groupBy("personid", "movieid")
        .agg(F.count_distinct("character_name").alias("characters"))
        .filter("characters > 1")
    )


def deduplicate_credits(credits: DataFrame) -> DataFrame:
    """Deduplicate credits by movie, person and role, keeping the minimum character name."""
    grouped_credits = credits.groupBy("movieid", "personid", "kind")
    return grouped_credits.agg(F.min("character_name").alias("character_name"))


def find_costar_pairs(credits: DataFrame) -> DataFrame:
    """Find the pairs of actors who appear together in more than one movie."""
    return find_repeated_pairs(_build_cast_memberships(credits)).select(
        F.col("a").alias("actor_a"),
        F.col("b").alias("actor_b"),
        F.col("shared").alias("shared_movies"),
        F.col("first_group").alias("first_movieid"),
    )


def compute_costar_distances(credits: DataFrame) -> DataFrame:
    """Compute co-star graph distances from the actor with the most movies; null if unreachable."""
    memberships = _build_cast_memberships(credits)
    movie_counts = memberships.groupBy("item").count()
    source_actor = movie_counts.orderBy(F.desc("count"), "item").limit(1)
    distances = movie_counts.join(
        compute_shortest_distances(memberships, source_actor), "item", "left"
    )
    return distances.select(F.col("item").alias("personid"), "distance")


def _build_cast_memberships(credits: DataFrame) -> DataFrame:
    return materialize(select_role_credits(credits, "actor").toDF("group", "item"))


def _select_person_names(people: DataFrame, role: str) -> DataFrame:
    return people.select(
        F.col("personid").alias(f"{role}id"), F.col("person_name").alias(role)
    )


def _join_actor_movies(
    credits: DataFrame, movies: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Return one row per actor and existing movie that has genres, with ``year`` and ``genres``."""
    movie_years = movies.select(
        "movieid", start_year(F.col("year_text")).cast("int").alias("year")
    )
    return lookup_join(
        select_role_credits(credits, "actor"),
        movie_years.join(build_genre_sets(attributes), "movieid"),
        "movieid",
    )


def _find_frequent_actors(
    actor_movies: DataFrame, people: DataFrame, count_threshold: int
) -> DataFrame:
    by_genre_and_actor = actor_movies.withColumn("genre", F.explode("genres")).groupBy(
        "genre", "actorid"
    )
    counts = by_genre_and_actor.agg(
        F.count("*").alias("num"), F.min("year").alias("debut")
    )
    return lookup_join(
        counts.filter(F.col("num") > count_threshold),
        _select_person_names(people, "actor"),
        "actorid",
    )
