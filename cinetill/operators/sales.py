"""Sales reports: yearly units, best sellers, and movies frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.functions.dates import in_year_range
from cinetill.operators.catalogue import select_attribute_values
from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize
from cinetill.plans.partners import find_nearest_neighbours
from cinetill.plans.ranking import filter_max_per_group


def filter_placed_orders(orders: DataFrame) -> DataFrame:
    """Filter out open carts (orders with a null status)."""
    return orders.filter(F.col("status").isNotNull())


def select_sold_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Select lines with a positive quantity from placed orders, with order date and customer."""
    placed_orders = filter_placed_orders(orders).select(
        "orderid", "orderdate", "customerid"
    )
    return lookup_join(lines.filter("quantity > 0"), placed_orders, "orderid")


def select_sold_movies(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``movieid`` to each sold line, excluding products without a movie."""
    movie_products = products.filter(F.col("movieid").isNotNull()).select(
        "prod_id", "movieid"
    )
    return lookup_join(select_sold_lines(orders, lines), movie_products, "prod_id")


def aggregate_yearly_movie_sales(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    movies: DataFrame,
    year_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Sum units sold per movie and order year, across all editions and net of returns.

    The ``year_range`` bounds are inclusive and may be in either order. Lines are pre-aggregated by
    product before the catalogue join, so even a best seller contributes only one row per year.
    """
    order_date = F.col("orderdate")
    dated_orders = filter_placed_orders(orders).filter(
        in_year_range(order_date, *year_range) if year_range else order_date.isNotNull()
    )
    valid_lines = lines.filter(F.col("quantity").isNotNull())
    product_sales = (
        lookup_join(
            valid_lines,
            dated_orders.select("orderid", F.year(order_date).alias("year")),
            "orderid",
        )
        .groupBy("year", "prod_id")
        .agg(F.sum("quantity").alias("sales"))
    )
    movie_sales = (
        product_sales.join(products.select("prod_id", "movieid"), "prod_id")
        .groupBy("year", "movieid")
        .agg(F.sum("sales").alias("sales"))
    )
    sales_with_titles = movie_sales.join(movies, "movieid")
    return sales_with_titles.select(
        "year", "movieid", F.col("movietitle").alias("film"), "sales"
    )


def top_sales(yearly_sales: DataFrame) -> DataFrame:
    """Return each year's best sellers, including ties, sorted by sales descending."""
    return filter_max_per_group(yearly_sales, "year", "sales").orderBy(
        F.desc("sales"), "year", "movieid"
    )


def genre_best_sellers(yearly_sales: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return the best sellers per year and genre, with their share of the genre's units."""
    group_keys = ["year", "genre"]
    genre_sales = materialize(
        yearly_sales.join(select_attribute_values(attributes, "genre"), "movieid")
    )
    totals = genre_sales.groupBy(group_keys).agg(F.sum("sales").alias("genre_sales"))
    return lookup_join(
        filter_max_per_group(genre_sales, group_keys, "sales"), totals, group_keys
    ).select(
        *group_keys,
        "movieid",
        "film",
        "sales",
        "genre_sales",
        F.try_divide("sales", "genre_sales").alias("share"),
    )


def bought_together(
    orders: DataFrame, lines: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """For every movie, rank the ``k`` movies that co-occur with it most often in placed orders."""
    baskets = select_sold_movies(orders, lines, products).select(
        F.col("orderid").alias("group"), F.col("movieid").alias("item")
    )
    return find_nearest_neighbours(materialize(baskets.distinct()), k).select(
        F.col("item").alias("movieid"),
        "place",
        F.col("partner").alias("other_movieid"),
        F.col("shared").alias("shared_orders"),
    )
