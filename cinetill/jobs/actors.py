"""Reports on actors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetill.operators import actors
from cinetill.operators.dimensions import movie_attributes
from cinetill.operators.documents import with_json_column
from cinetill.plans.lineage import materialize
from cinetill.sources.layout import laid_out
from cinetill.sources.store import Snapshot, load_tables

# Columns of the top-actors report that the storefront displays.
PAGE_FIELDS = ("actor", "director", "film", "year", "movieid", "num", "debut")


def actor_genre_counts(
    spark: SparkSession, data_dir: str, *, more_than: int = 4
) -> DataFrame:
    """Count movies per actor and genre, keeping counts above ``more_than``."""
    return actors.count_actor_movies_by_genre(
        *_read_cast_tables(load_tables(spark, data_dir)), more_than
    )


def top_actors(
    spark: SparkSession, data_dir: str, *, genre: str | None = None
) -> DataFrame:
    """Rank frequent actors by movie count in one or all genres, with debut movies and directors."""
    report = actors.top_actors(*_read_cast_tables(load_tables(spark, data_dir)), genre)
    return report.drop("year_text").orderBy(
        "genre", F.desc("num"), "actorid", "movieid"
    )


def top_actors_page(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, n: int = 10
) -> DataFrame:
    """Publish each genre's first ``n`` top-actor rows as storefront JSON, partitioned by genre."""
    snapshot = load_tables(spark, data_dir)
    page = actors.top_actors_page(actors.top_actors(*_read_cast_tables(snapshot)), n)
    page = materialize(page.withColumnRenamed("year_text", "year"))
    partitioned_pages = laid_out(
        page.select("genre", "place", *PAGE_FIELDS),
        {"genre_folder": F.col("genre")},
        sort_by=["place"],
        format="json",
    )
    snapshot.branch(out_dir, "top_actors_page").publish(
        {"top_actor_pages": partitioned_pages}
    )
    return with_json_column(page, *PAGE_FIELDS, name="payload").select(
        "genre", "place", "actorid", "movieid", "directorid", "num", "debut", "payload"
    )


def conflicting_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actors credited with different character names in the same movie."""
    return actors.conflicting_roles(load_tables(spark, data_dir)["credits"])


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of actors who have appeared together more than once."""
    return actors.find_costar_pairs(load_tables(spark, data_dir)["credits"])


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's distance from the most prolific actor in the co-star graph."""
    return actors.compute_costar_distances(load_tables(spark, data_dir)["credits"])


def _read_cast_tables(snapshot: Snapshot) -> list[DataFrame]:
    return [*snapshot.read("credits", "people", "movies"), movie_attributes(snapshot)]
