"""Sales mart: sales facts by month, country and genre, and a cube of their subtotals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.functions.dates import year_month
from cinetill.functions.money import MONEY_SUM_TYPE
from cinetill.operators.catalogue import build_genre_sets
from cinetill.operators.sales import filter_placed_orders
from cinetill.plans.joins import lookup_join, union_all

# Maps each dimension to its one-letter code in the grain column.
DIMENSIONS = {"order_month": "m", "country": "c", "genre": "g"}

_CUBE_KEY = ("grain", *DIMENSIONS)
_MEASURES = (
    "line_count",
    "unpriced_lines",
    "units",
    "revenue",
    "order_count",
    "buyers",
)


def sales(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    attributes: DataFrame,
) -> DataFrame:
    """Build sales facts from lines with a positive quantity in placed orders that have a date.

    Unknown customers get a null country, and unknown products get an empty genre array.
    """
    dated_orders = filter_placed_orders(orders).dropna(subset="orderdate")
    order_dims = lookup_join(
        dated_orders, customers.select("customerid", "country"), "customerid", "left"
    ).select(
        "orderid",
        "customerid",
        year_month(F.col("orderdate")).alias("order_month"),
        "country",
    )
    product_genres = lookup_join(
        products, build_genre_sets(attributes), "movieid"
    ).select("prod_id", "genres")
    sold_lines = lookup_join(
        lines.filter("quantity > 0"), product_genres, "prod_id", "left"
    )
    genres = F.coalesce("genres", F.array()).alias("genres")
    # Join orders last to keep each order's rows co-located for partial aggregation before a shuffle.
    facts = lookup_join(sold_lines, order_dims, "orderid")
    return facts.select(*order_dims.columns, "prod_id", genres, "quantity", "price")


def build_sales_cube(sales: DataFrame) -> DataFrame:
    """Aggregate ``sales`` by every subset of ``DIMENSIONS``, with exact order and buyer counts.

    ``grain`` has "-" for each rolled-up dimension, whose column is then null. A sale counts under
    each of its genres (or under null if it has none), but only once when genre is rolled up.

    A plain cube with two distinct counts would shuffle each sale and genre 24 times. Instead, each
    order, customer-month and customer is shuffled as one row with a genre array, which is exploded
    only just before aggregation into cube cells. An order has one month and a customer has one
    country, so the remaining totals are sums of those cells.
    """
    genres = F.when(F.size("genres") > 0, F.col("genres")).otherwise(
        F.array(F.lit(None))
    )
    sales = sales.withColumn("genres", genres)
    orders = _merge_genres_by_key(
        sales, "orderid", "customerid", "order_month", "country"
    )
    monthly_buyers = _merge_genres_by_key(
        orders, "customerid", "order_month", "country"
    )
    all_buyers = _merge_genres_by_key(monthly_buyers, "customerid", "country")

    line_sums = _cells(
        sales,
        "mcg",
        line_count=F.count("*"),
        unpriced_lines=F.count_if(F.col("price").isNull()),
        units=F.sum("quantity"),
        revenue=F.sum("price"),
    )
    order_counts = _cells(orders, "mcg", order_count=F.count("*"))
    additive_measures = union_all([line_sums, order_counts], fill_missing=True)
    buyer_count = F.count("customerid")
    aggregates = [
        _expand_for_rollup(additive_measures, "order_month", DIMENSIONS["order_month"]),
        _cells(monthly_buyers, "mcg", buyers=buyer_count),
        _cells(
            all_buyers.withColumn("order_month", F.lit(None)), "-cg", buyers=buyer_count
        ),
    ]
    return (
        _expand_for_rollup(
            union_all(aggregates, fill_missing=True), "country", DIMENSIONS["country"]
        )
        .groupBy(*_CUBE_KEY)
        .agg(*(F.sum(name).alias(name) for name in _MEASURES))
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM_TYPE))
    )


def _merge_genres_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Merge ``genres`` into one deduplicated array per key."""
    return df.groupBy(*keys).agg(
        F.array_distinct(F.flatten(F.collect_set("genres"))).alias("genres")
    )


def _cells(df: DataFrame, grain: str, **measures: Column) -> DataFrame:
    """Aggregate by month and country, both per genre and across all genres."""
    expanded = _expand_for_rollup(
        df.withColumn("grain", F.lit(grain)), "genres", DIMENSIONS["genre"]
    )
    grouped = expanded.withColumn("genre", F.explode_outer("genres")).groupBy(
        *_CUBE_KEY
    )
    return grouped.agg(*(measure.alias(name) for name, measure in measures.items()))


def _expand_for_rollup(df: DataFrame, column: str, grain_code: str) -> DataFrame:
    """Emit each row twice: at its current grain, and with ``column`` set to null for the rollup."""
    is_rollup = F.col("in_total")
    expanded = df.withColumn("in_total", F.explode(F.lit([False, True])))
    grain = F.replace(
        "grain", F.lit(grain_code), F.when(is_rollup, "-").otherwise(grain_code)
    )
    return expanded.withColumns(
        {"grain": grain, column: F.when(~is_rollup, F.col(column))}
    )
