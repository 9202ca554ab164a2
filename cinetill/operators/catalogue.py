"""Movie catalogue transformations: years, titles, attribute lists, listing cards and pagination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.functions.titles import strip_title_suffix, end_year, start_year
from cinetill.plans.joins import lookup_join, force_shuffle_join
from cinetill.plans.ordering import number_rows
from cinetill.plans.ranking import top_k


def select_attribute_values(attributes: DataFrame, kind: str) -> DataFrame:
    """Select the distinct ``(movieid, <kind>)`` pairs for "genre", "country" or "language"."""
    kind_attributes = attributes.filter(F.col("kind") == kind)
    return kind_attributes.select("movieid", F.col("attr_value").alias(kind)).distinct()


def build_genre_sets(attributes: DataFrame) -> DataFrame:
    """Collect the sorted, distinct ``genres`` of each movie that has any, for a shuffle join."""
    genres = attributes.filter(F.col("kind") == "genre").groupBy("movieid")
    return force_shuffle_join(
        genres.agg(F.sort_array(F.collect_set("attr_value")).alias("genres"))
    )


def filter_movies_by_year(movies: DataFrame, year: str) -> DataFrame:
    """Return movies whose ``year_text`` equals ``year``; ranges starting in it do not match."""
    return movies.filter(F.col("year_text") == year).select("movieid", "movietitle")


def filter_movies_by_country(
    movies: DataFrame, attributes: DataFrame, country: str
) -> DataFrame:
    """Return movies from the given country."""
    country_movies = select_attribute_values(attributes, "country").filter(
        F.col("country") == country
    )
    return movies.join(country_movies, "movieid", "left_semi")


def split_year_range(movies: DataFrame) -> DataFrame:
    """Parse ``year_text`` into ``start_year`` and ``end_year`` where neither is already set."""
    year_text = F.col("year_text")
    years = {"start_year": start_year(year_text), "end_year": end_year(year_text)}
    if set(years) <= set(movies.columns):
        both_null = F.coalesce(*years).isNull()
        years = {
            name: F.when(both_null, year).otherwise(F.col(name))
            for name, year in years.items()
        }
    return movies.withColumns(years)


def clean_titles(movies: DataFrame) -> DataFrame:
    """Return each movie's ``title`` without the bracketed suffix, and its start ``year``."""
    return movies.select(
        "movieid",
        strip_title_suffix(F.col("movietitle")).alias("title"),
        start_year(F.col("year_text")).alias("year"),
    )


def with_attribute_lists(
    movies: DataFrame,
    attributes: DataFrame,
    credits: DataFrame,
    people: DataFrame,
    roles: tuple[str, ...] = ("director", "actor"),
    repeats: bool = True,
) -> DataFrame:
    """Add sorted array columns: ``genres``, and ``<role>s`` with the names credited in each role.

    Names are deduplicated when ``repeats`` is false. Genres and names are aggregated before the
    join to movies to avoid fan-out. For a small subset of movies, filter the attributes and
    credits first with ``filter_tables_by_movies``.
    """
    collect_fn = F.collect_list if repeats else F.collect_set

    def collect_names(role: str) -> Column:
        return F.sort_array(
            collect_fn(F.when(F.col("kind") == role, F.col("person_name")))
        )

    named_credits = lookup_join(
        credits.filter(F.col("kind").isin(*roles)), people, "personid"
    )
    role_lists = named_credits.groupBy("movieid").agg(
        *(collect_names(role).alias(f"{role}s") for role in roles)
    )
    enriched = movies.join(build_genre_sets(attributes), "movieid", "left").join(
        role_lists, "movieid", "left"
    )
    array_columns = ["genres", *(f"{role}s" for role in roles)]
    return enriched.withColumns(
        {name: F.coalesce(name, F.array()) for name in array_columns}
    )


def filter_tables_by_movies(movies: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Filter each table to the rows whose ``movieid`` is in ``movies``."""
    return [
        lookup_join(table, movies.select("movieid"), "movieid", "left_semi")
        for table in tables
    ]


def build_movie_cards(
    movies: DataFrame,
    attributes: DataFrame,
    credits: DataFrame,
    people: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Build listing cards with ``title``, distinct ``genres`` and distinct ``directors``."""
    titles = movies.select(
        "movieid", F.col("movietitle").alias("title"), *extra_columns
    )
    return with_attribute_lists(
        titles, attributes, credits, people, ("director",), repeats=False
    )


def build_movie_details(
    movies: DataFrame, attributes: DataFrame, credits: DataFrame, people: DataFrame
) -> DataFrame:
    """Build a detail record (listing card plus year) for every movie that has a genre."""
    return build_movie_cards(movies, attributes, credits, people, "year_text").filter(
        F.size("genres") > 0
    )


def catalogue_pages(
    movies: DataFrame,
    attributes: DataFrame,
    credits: DataFrame,
    people: DataFrame,
    page_size: int = 100,
) -> DataFrame:
    """Paginate movie cards in id order, adding a 1-based ``page`` and ``place`` within the page."""
    row_offset = F.col("number") - 1
    page_positions = number_rows(
        movies.select("movieid"), ["movieid"], "number"
    ).select(
        "movieid",
        (F.floor(row_offset / page_size) + 1).alias("page"),
        (row_offset % page_size + 1).cast("int").alias("place"),
    )
    return page_positions.join(
        build_movie_cards(movies, attributes, credits, people), "movieid"
    )


def latest_movies(movies: DataFrame, attributes: DataFrame, n: int = 400) -> DataFrame:
    """Rank the ``n`` newest movies per country."""
    country_movies = lookup_join(
        select_attribute_values(attributes, "country"),
        _filter_movies_with_year(movies),
        "movieid",
    )
    ranked = top_k(country_movies, "country", _newest_first_order(), n)
    return ranked.select("country", "place", "movieid", "movietitle", "year_text")


def get_newest_movies(movies: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` newest movies, excluding those without a year."""
    return _filter_movies_with_year(movies).orderBy(_newest_first_order()).limit(n)


def _filter_movies_with_year(movies: DataFrame) -> DataFrame:
    has_year = start_year(F.col("year_text")).isNotNull()
    return movies.filter(has_year).select("movieid", "movietitle", "year_text")


def _newest_first_order() -> list[Column]:
    # Years compare as strings, so the series "1998-2000" sorts as newer than the film "1998".
    return [F.desc("year_text"), F.asc("movieid")]
