"""Cascading delete jobs. Each job publishes its tables atomically.

Rows are removed from every table in the new version, including bridge, layout, history and reject
tables. They remain in earlier versions of the store and in the feeds, which it only references.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetill.jobs import (
    leaves_no_scratch,
    stage_deletion,
    with_derived_tables,
    without_tables,
)
from cinetill.operators import audits, deletion, dimensions
from cinetill.operators.cities import summarize_city_activity
from cinetill.operators.inventory import get_alerted_products
from cinetill.plans.joins import union_all
from cinetill.plans.lineage import temporary_results
from cinetill.schemas import ATTRIBUTE_TABLES, BRIDGE_KEYS
from cinetill.sources import copies
from cinetill.sources.store import Snapshot, load_tables

CUSTOMER_TABLES = ("customers", "shop_orders", "orderdetail")
CATALOGUE_TABLES = ("movies", "people", "credits", "movie_attributes")
NORMALIZED_TABLES = tuple(name for pair in ATTRIBUTE_TABLES.values() for name in pair)


@leaves_no_scratch
def delete_city(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    city: str = "herman",
) -> DataFrame:
    """Delete a city's customers, orders and order lines, and report row counts per table.

    The city's activity before and after the deletion is written to ``city_deletion_report``.
    """
    snapshot = load_tables(spark, data_dir)
    staged, _ = _delete_and_sync(
        snapshot.branch(out_dir, "delete_city"), {"customers": F.col("city") == city}
    )
    report = union_all(
        summarize_city_activity(*tables.read(*CUSTOMER_TABLES), [city]).withColumn(
            "moment", F.lit(label)
        )
        for label, tables in {"before": snapshot, "after": staged}.items()
    )
    published = staged.publish({"city_deletion_report": report})
    return deletion.compare_row_counts(snapshot, published, list(CUSTOMER_TABLES))


@leaves_no_scratch
def cascade_delete_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete closed accounts and count the deleted orders and order lines per customer."""
    snapshot = load_tables(spark, data_dir)
    close_events = snapshot["account_events"].filter(F.col("kind") == "close")
    target = snapshot.branch(out_dir, "cascade_delete_customers")
    staged, deletion_result = _delete_and_sync(target, {"customers": close_events})
    staged.publish({})
    return deletion.count_deletions_per_customer(deletion_result)


@leaves_no_scratch
def cascade_delete_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    edition: str = "Ex-rental",
) -> DataFrame:
    """Delete an edition's products, inventory and order lines, skipping products with an alert."""
    snapshot = load_tables(spark, data_dir)
    edition_filter = F.col("description") == edition
    target_products = snapshot["products"].filter(edition_filter)
    staged, _ = _delete_and_sync(
        snapshot.branch(out_dir, "cascade_delete_products"),
        {"products": edition_filter},
    )
    blocked_products = get_alerted_products(
        target_products, snapshot["inventory"]
    ).withColumn("reason", F.lit("alert"))
    staged.publish({"blocked_products": blocked_products})
    return deletion.count_deletions_per_product(
        target_products, snapshot["inventory"], snapshot["orderdetail"]
    )


@leaves_no_scratch
def cascade_delete_catalogue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    decade: int = 1940,
    person: str = "Drovenix, Talbrin",
    genre: str = "Short",
) -> DataFrame:
    """Delete a decade's movies, a person and a genre, with credits, attributes and bridge rows."""
    before = with_derived_tables(
        load_tables(spark, data_dir).branch(out_dir, "cascade_delete_catalogue")
    )
    deletion_targets = {
        "movies": _in_decade(decade),
        "people": F.col("person_name") == person,
    }
    staged, _ = _delete_and_sync(
        before,
        deletion_targets
        | dimensions.build_deletion_targets(before, {"genre": [genre]}),
    )
    table_names = [
        name for name in (*CATALOGUE_TABLES, *NORMALIZED_TABLES) if name in before
    ]
    return deletion.compare_row_counts(before, staged.publish({}), table_names)


def prune_normalized_catalogue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    decade: int = 1940,
    genres: Sequence[str] = ("Short",),
    languages: Sequence[str] = ("Lumnixese",),
    countries: Sequence[str] = ("UK",),
) -> DataFrame:
    """Cascade-delete a decade's movies and given dimension values from the normalised catalogue.

    If the store is not yet normalised, dimension and bridge tables first replace its raw
    attributes. The report shows the effect on each dimension value, its bridge rows and its movies.
    """
    snapshot = load_tables(spark, data_dir)
    target = with_derived_tables(snapshot.branch(out_dir, "prune_normalized_catalogue"))
    with temporary_results(spark):
        normalized_tables = {}
        if not dimensions.is_normalized(target):
            normalized_tables = dimensions.normalize_attributes(
                snapshot["movie_attributes"]
            )
        before = without_tables(target, "movie_attributes").publish(normalized_tables)
    target_movies = before["movies"].filter(_in_decade(decade))
    delete_from_catalogue(
        spark,
        before.root,
        movieids=target_movies,
        genres=genres,
        languages=languages,
        countries=countries,
    )
    return dimensions.build_pruning_report(before, load_tables(spark, before.root))


def delete_from_catalogue(
    spark: SparkSession,
    store_dir: str,
    *,
    movieids: Sequence[int] | DataFrame = (),
    genres: Sequence[str] = (),
    languages: Sequence[str] = (),
    countries: Sequence[str] = (),
) -> DataFrame:
    """Delete movies and dimension values from a normalised store, and audit its bridge tables.

    IDs are preserved, as are movies and values left without bridge rows. The report lists missing
    IDs still referenced by any of the six bridge foreign keys. The orphaned rows are written to
    ``orphans_<bridge>_<column>``.
    """
    store = load_tables(spark, store_dir)
    if not dimensions.is_normalized(store):
        raise ValueError(
            f"{store.root} has no bridges; run normalize_attributes first."
        )
    target_movies = (
        movieids
        if isinstance(movieids, DataFrame)
        else F.col("movieid").isin(list(movieids))
    )
    dimension_values = {"genre": genres, "language": languages, "country": countries}
    with temporary_results(spark):
        staged, _ = _delete_and_sync(
            store,
            {"movies": target_movies}
            | dimensions.build_deletion_targets(store, dimension_values),
        )
    staged = staged.stage(
        {"missing_bridge_ids": audits.missing_ids(staged, BRIDGE_KEYS)}
    )
    missing_ids = staged["missing_bridge_ids"]
    staged.publish(audits.build_orphan_tables(staged, missing_ids, BRIDGE_KEYS))
    return missing_ids


def _delete_and_sync(
    snapshot: Snapshot, deletion_targets: Mapping[str, Column | DataFrame]
) -> tuple[Snapshot, deletion.Deletion]:
    staged, deletion_result = stage_deletion(snapshot, deletion_targets)
    return copies.sync(staged), deletion_result


def _in_decade(decade: int) -> Column:
    return F.col("year_text").startswith(str(decade // 10))
