"""Sales and customer purchase reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetill.jobs import sized_by_order_lines
from cinetill.operators import cities, orders, sales
from cinetill.operators.dimensions import movie_attributes
from cinetill.operators.pages import AccountPages
from cinetill.sources import layout
from cinetill.sources.store import load_tables

SALES_TABLES = ("shop_orders", "orderdetail", "products", "movies")


def yearly_movie_sales(
    spark: SparkSession, data_dir: str, *, year1: int = 2014, year2: int = 2021
) -> DataFrame:
    """Aggregate units sold by movie and year, across all editions."""
    snapshot = load_tables(spark, data_dir)
    return sales.aggregate_yearly_movie_sales(
        *snapshot.read(*SALES_TABLES), (year1, year2)
    )


def top_sales(
    spark: SparkSession, data_dir: str, *, year1: int = 2014, year2: int = 2021
) -> DataFrame:
    """Find the best-selling movies of each year in a range, sorted by sales descending."""
    return sales.top_sales(
        yearly_movie_sales(spark, data_dir, year1=year1, year2=year2)
    )


def genre_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best sellers per genre and year, with their share of the genre's sales."""
    snapshot = load_tables(spark, data_dir)
    yearly_sales = sales.aggregate_yearly_movie_sales(*snapshot.read(*SALES_TABLES))
    return sales.genre_best_sellers(yearly_sales, movie_attributes(snapshot))


@sized_by_order_lines
def bought_together(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """For each movie, return the titles most frequently purchased in the same order."""
    snapshot = load_tables(spark, data_dir)
    return sales.bought_together(
        *snapshot.read("shop_orders", "orderdetail", "products"), k
    )


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all order lines with their customer, movie title and current price."""
    return orders.order_lines(*load_tables(spark, data_dir).read(*SALES_TABLES))


def purchase_history(
    spark: SparkSession,
    data_dir: str,
    *,
    customerids: Sequence[int] | DataFrame | None = None,
) -> DataFrame:
    """List past orders with their lines, newest first, optionally filtered by ``customerids``."""
    snapshot = load_tables(spark, data_dir)
    if customerids is not None:
        return AccountPages(snapshot, customerids).history()
    return orders.build_purchase_history(*snapshot.read(*SALES_TABLES))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open carts and paid, processed and shipped orders."""
    return orders.count_orders_by_status(load_tables(spark, data_dir)["shop_orders"])


def count_status(
    spark: SparkSession, layout_dir: str, *, status: str | None = None
) -> DataFrame:
    """Count orders with ``status`` (default: carts) in a stored layout, using partition pruning."""
    partitioned_orders = load_tables(spark, layout_dir)[layout.ORDERS]
    return layout.orders_with_status(partitioned_orders, status).agg(
        F.count("*").alias("n")
    )


def distinct_cities(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = "201604",
    card_type: str = "VISA",
    from_layout: bool = False,
) -> DataFrame:
    """Count the distinct cities of customers with ``card_type`` who ordered in ``month``.

    ``from_layout`` reads only that month and card type from the most recently written layout.
    """
    snapshot = load_tables(spark, data_dir)
    if from_layout:
        customers_df = layout.customers_with_card(snapshot[layout.CUSTOMERS], card_type)
        orders_df = layout.orders_of_month(snapshot[layout.ORDERS], month)
    else:
        customers_df, orders_df = snapshot.read("customers", "shop_orders")
    return cities.count_distinct_cities(customers_df, orders_df, month, card_type)


def city_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers, orders and lines per city to show what deleting a city would remove."""
    snapshot = load_tables(spark, data_dir)
    return cities.summarize_city_activity(
        *snapshot.read("customers", "shop_orders", "orderdetail")
    )
