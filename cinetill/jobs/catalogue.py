"""Jobs for movie catalogue listings, search and related titles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetill.jobs import leaves_no_scratch, without_tables
from cinetill.operators import catalogue, dimensions, facets, related, search
from cinetill.operators.dimensions import read_catalogue_tables, movie_attributes
from cinetill.operators.pages import MoviePages
from cinetill.plans.joins import semi_join
from cinetill.plans.lineage import temporary_results
from cinetill.sources.catalogue_files import join_entries_with_cast, parse_catalogues
from cinetill.sources.store import load_tables


def movies_by_year(
    spark: SparkSession, data_dir: str, *, year: str = "1949"
) -> DataFrame:
    """List movies from the given year."""
    return catalogue.filter_movies_by_year(load_tables(spark, data_dir)["movies"], year)


def split_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each movie's year or year range into numeric start and end years."""
    movies = catalogue.split_year_range(load_tables(spark, data_dir)["movies"])
    return movies.select("movieid", "year_text", "start_year", "end_year")


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's start year and its title without the parenthesised suffix."""
    return catalogue.clean_titles(load_tables(spark, data_dir)["movies"])


def movie_attribute_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each movie's genres, directors and actors into lists."""
    movies, *other_tables = read_catalogue_tables(load_tables(spark, data_dir))
    return catalogue.with_attribute_lists(movies.select("movieid"), *other_tables)


def movie_details(
    spark: SparkSession,
    data_dir: str,
    *,
    movieids: Sequence[int] | DataFrame | None = None,
) -> DataFrame:
    """Build detail records for all movies that have a genre, or for the specified movies."""
    snapshot = load_tables(spark, data_dir)
    if movieids is not None:
        return MoviePages(snapshot, movieids).details()
    return catalogue.build_movie_details(*read_catalogue_tables(snapshot))


def catalogue_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = 100
) -> DataFrame:
    """Paginate the full catalogue as listing cards."""
    snapshot = load_tables(spark, data_dir)
    return catalogue.catalogue_pages(*read_catalogue_tables(snapshot), page_size)


def latest_movies(spark: SparkSession, data_dir: str, *, n: int = 400) -> DataFrame:
    """List the latest movies for each country."""
    snapshot = load_tables(spark, data_dir)
    return catalogue.latest_movies(snapshot["movies"], movie_attributes(snapshot), n)


def search_page(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "Lord",
    genres: Sequence[str] = ("Fantasy", "Drama"),
    n: int = 1000,
) -> DataFrame:
    """Search by title text and genres, and return the first ``n`` results as listing cards."""
    snapshot = load_tables(spark, data_dir)
    return search.search_page(*read_catalogue_tables(snapshot), text, genres, n)


def search_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching movies for each search in the request log."""
    snapshot = load_tables(spark, data_dir)
    return search.count_search_hits(
        *snapshot.read("store_requests", "movies"), movie_attributes(snapshot)
    )


def most_related_movies(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """For each movie, find the latest other movies that share all of its genres."""
    return related.most_related_movies(_genre_sets_with_years(spark, data_dir), k)


def related_movies(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """For each movie, find others that share at least half, but not all, of its genres."""
    return related.related_movies(_genre_sets_with_years(spark, data_dir), k)


def catalogue_facets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    text: str = "Lord",
    genres: Sequence[str] = ("Fantasy", "Drama"),
) -> DataFrame:
    """Count movies, search hits and top actors for each genre, language and country.

    The report is built from dimension and bridge tables, which replace the raw attributes when
    publishing to a new store. Search, page and actor report jobs also work on the normalised store.
    """
    snapshot = load_tables(spark, data_dir)
    target = snapshot.branch(out_dir, "catalogue_facets")
    if target.root != snapshot.root:
        target = without_tables(target, "movie_attributes")
    with temporary_results(spark):
        normalized_tables = {}
        if "movie_attributes" in snapshot:
            matched_attributes = semi_join(
                snapshot["movie_attributes"], snapshot["movies"], "movieid"
            )
            normalized_tables = dimensions.normalize_attributes(matched_attributes)
        published = target.publish(normalized_tables)
    attributes = dimensions.resolve_bridges(published)
    if not normalized_tables:
        attributes = semi_join(attributes, published["movies"], "movieid")
    hits = search.search_movies(published["movies"], attributes, text, genres)
    return facets.catalogue_facets(
        attributes, hits, published["credits"], published["people"]
    )


@leaves_no_scratch
def import_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the JSON documents in ``movies.catalogue`` and publish entry and cast tables.

    Malformed documents are written to ``quarantined_catalogues`` with their raw text.
    """
    snapshot = load_tables(spark, data_dir)
    documents = (
        snapshot["movies"].select("movieid", F.col("catalogue").alias("text")).dropna()
    )
    parsed = parse_catalogues(documents, "movieid")
    published = snapshot.branch(out_dir, "import_catalogue").publish(
        {
            "catalogue_entries": parsed.entries,
            "catalogue_cast": parsed.cast,
            "quarantined_catalogues": parsed.quarantined,
        }
    )
    entries_with_cast = join_entries_with_cast(
        published["catalogue_entries"], published["catalogue_cast"], "movieid"
    )
    entry_columns = ["entry_id", "titulo", "director", "precio", "anno", "categoria"]
    return entries_with_cast.select(
        "movieid", "entry_no", "cast_no", *entry_columns, "nombre", "personaje"
    )


def _genre_sets_with_years(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = load_tables(spark, data_dir)
    movie_years = catalogue.clean_titles(snapshot["movies"]).select("movieid", "year")
    return movie_years.join(
        catalogue.build_genre_sets(movie_attributes(snapshot)), "movieid"
    )
