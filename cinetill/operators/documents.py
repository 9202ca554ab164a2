"""Nested movie documents and the filters that populate storefront listings from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.operators.catalogue import clean_titles, with_attribute_lists
from cinetill.operators.related import with_related_lists


def build_movie_documents(
    movies: DataFrame, attributes: DataFrame, credits: DataFrame, people: DataFrame
) -> DataFrame:
    """Build one nested row per movie with its cleaned title, year, genres, directors and actors."""
    return with_attribute_lists(clean_titles(movies), attributes, credits, people)


def movie_documents(
    movies: DataFrame,
    attributes: DataFrame,
    credits: DataFrame,
    people: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Build documents with two lists of ``k`` related movies, drawn from the given movies only."""
    documents = build_movie_documents(movies, attributes, credits, people)
    return with_related_lists(documents, "title", "year", k=k)


def docs_by_genre_years(
    documents: DataFrame, genre: str, first: int, last: int
) -> DataFrame:
    """Filter documents by genre and an inclusive year range."""
    return documents.filter(
        F.array_contains("genres", genre) & F.col("year").between(first, last)
    )


def docs_by_title_pattern(
    documents: DataFrame, genre: str, year: int, regex: str
) -> DataFrame:
    """Filter documents by genre, year and a ``regex`` match anywhere in the title."""
    return docs_by_genre_years(documents, genre, year, year).filter(
        F.col("title").rlike(regex)
    )


def docs_with_all_actors(documents: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return documents whose cast includes all ``names``, or no rows if ``names`` is empty."""
    if not names:
        return documents.limit(0)
    return documents.filter(F.size(F.array_except(F.lit(list(names)), "actors")) == 0)


def with_json_column(
    df: DataFrame, *fields: Column | str, name: str = "json"
) -> DataFrame:
    """Serialize ``fields`` (all columns by default) into a JSON column, including nulls."""
    document = F.struct(*(fields or df.columns))
    return df.withColumn(name, F.to_json(document, {"ignoreNullFields": "false"}))
