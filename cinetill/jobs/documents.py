"""Jobs that export the catalogue as nested JSON documents and query the exported documents."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetill.operators import documents
from cinetill.operators.catalogue import (
    filter_movies_by_country,
    get_newest_movies,
    filter_tables_by_movies,
)
from cinetill.operators.dimensions import read_catalogue_tables
from cinetill.plans.joins import union_all
from cinetill.plans.lineage import materialize, temporary_results
from cinetill.sources.documents import write_documents
from cinetill.sources.store import load_tables

# Movie document filters, keyed by the storefront shelf (featured collection) they populate.
DOCUMENT_QUERIES = {
    "sci_fi": partial(
        documents.docs_by_genre_years, genre="Sci-Fi", first=1994, last=1998
    ),
    "drama_the": partial(
        documents.docs_by_title_pattern, genre="Drama", year=1998, regex=r", The\z"
    ),
    "duo": partial(
        documents.docs_with_all_actors,
        names=["Quolathar, Ysmerra", "Drovenix, Talbrin"],
    ),
}


def export_movie_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    country: str = "UK",
    n: int = 400,
) -> DataFrame:
    """Export a country's newest movies as documents, limiting related movies to that subset."""
    snapshot = load_tables(spark, data_dir)
    movies, attributes, credits, people = read_catalogue_tables(snapshot)
    target = snapshot.branch(out_dir, "export_movie_documents")
    with temporary_results(spark):
        newest_movies = materialize(
            get_newest_movies(filter_movies_by_country(movies, attributes, country), n)
        )
        movie_docs = documents.movie_documents(
            newest_movies,
            *filter_tables_by_movies(newest_movies, attributes, credits),
            people,
        )
        return write_documents(target, "newest_documents", movie_docs)


def movie_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every movie as a document, with related movies from the whole catalogue."""
    snapshot = load_tables(spark, data_dir)
    with temporary_results(spark):
        movie_docs = documents.movie_documents(*read_catalogue_tables(snapshot))
        return write_documents(
            snapshot.branch(out_dir, "movie_documents"), "movie_documents", movie_docs
        )


def query_movie_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    country: str = "UK",
    queries: Mapping[str, Callable[[DataFrame], DataFrame]] = DOCUMENT_QUERIES,
) -> DataFrame:
    """Export a country's movies as documents and run each query against the stored documents."""
    snapshot = load_tables(spark, data_dir)
    movies, attributes, credits, people = read_catalogue_tables(snapshot)
    country_movies = filter_movies_by_country(movies, attributes, country)
    movie_docs = documents.build_movie_documents(
        country_movies,
        *filter_tables_by_movies(country_movies, attributes, credits),
        people,
    )
    target = snapshot.branch(out_dir, "query_movie_documents")
    stored_docs = write_documents(target, "country_documents", movie_docs)
    output_columns = ["movieid", "title", "year", "genres", "actors"]
    return union_all(
        query(stored_docs).select(F.lit(name).alias("shelf"), *output_columns)
        for name, query in queries.items()
    )
