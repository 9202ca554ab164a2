"""Product inventory: availability, shortfalls, stock consumption and stock-out alerts.

A product with no inventory row or a null stock is untracked and never has a shortfall. An alert is
stored as the ``empty_date`` of the product's inventory row and is not cleared by restocking.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.plans.joins import lookup_join, semi_join
from cinetill.plans.ordering import BlockWindow
from cinetill.schemas import LINE_KEY


def sum_ordered_quantities(
    orders: DataFrame, lines: DataFrame, *order_columns: str
) -> DataFrame:
    """Sum positive quantities per order and product for ``orders``, keeping ``order_columns``."""
    order_lines = lookup_join(
        lines.filter("quantity > 0"),
        orders.select("orderid", *order_columns),
        "orderid",
    )
    return order_lines.groupBy(*LINE_KEY, *order_columns).agg(
        F.sum("quantity").alias("quantity")
    )


def get_movie_products(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return movie products that have an inventory row, with their stock."""
    movie_products = products.filter(F.col("movieid").isNotNull())
    return movie_products.join(inventory.select("prod_id", "stock"), "prod_id")


def product_lookup(
    product_ids: DataFrame, products: DataFrame, inventory: DataFrame, movies: DataFrame
) -> DataFrame:
    """Look up title, price and stock by ``prod_id``; ``complete`` if both joins found a match."""
    stock_levels = inventory.select("prod_id", "stock", F.lit(True).alias("stocked"))
    titles = movies.select("movieid", "movietitle", F.lit(True).alias("titled"))
    matched_products = semi_join(products, product_ids, "prod_id").join(
        stock_levels, "prod_id", "left"
    )
    is_complete = F.col("stocked").isNotNull() & F.col("titled").isNotNull()
    return lookup_join(matched_products, titles, "movieid", "left").select(
        "prod_id",
        "movietitle",
        "price",
        "description",
        "stock",
        is_complete.alias("complete"),
    )


def filter_stock_alerts(inventory: DataFrame) -> DataFrame:
    """Return inventory rows that have a stock-out alert."""
    return inventory.filter(F.col("empty_date").isNotNull())


def get_alerted_products(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return products that have a stock-out alert, with their stock, units sold and alert date."""
    alerts = filter_stock_alerts(inventory).select(
        "prod_id", "stock", "units_sold", "empty_date"
    )
    return products.join(alerts, "prod_id")


def get_unalerted_products(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return products without a stock-out alert; only these can be added to a guest cart."""
    return products.join(filter_stock_alerts(inventory), "prod_id", "left_anti")


def stock_shortfalls(
    orders: DataFrame, lines: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Find open cart lines whose quantity exceeds stock, checking each cart independently."""
    demand = sum_ordered_quantities(orders.filter(F.col("status").isNull()), lines)
    demand_with_stock = lookup_join(demand, inventory, "prod_id")
    return demand_with_stock.filter("quantity > stock").select(
        *LINE_KEY, "quantity", "stock"
    )


def oversold_products(
    orders: DataFrame, lines: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Find products whose total demand across all open carts exceeds their stock."""
    demand = (
        sum_ordered_quantities(orders.filter(F.col("status").isNull()), lines)
        .groupBy("prod_id")
        .agg(F.count("*").alias("carts"), F.sum("quantity").alias("demand"))
    )
    return (
        demand.join(inventory.select("prod_id", "stock"), "prod_id")
        .withColumn("missing", F.col("demand") - F.col("stock"))
        .filter("missing > 0")
    )


def consume_inventory(
    paid_orders: DataFrame, lines: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Move the units of paid orders from ``stock`` to ``units_sold``, without checking stock."""
    paid_lines = lookup_join(
        lines.filter("quantity > 0"),
        paid_orders.select("orderid"),
        "orderid",
        "left_semi",
    )
    consumed = paid_lines.groupBy("prod_id").agg(F.sum("quantity").alias("consumed"))
    return apply_stock_consumption(
        inventory.join(consumed, "prod_id", "left").fillna({"consumed": 0})
    )


def apply_stock_consumption(inventory: DataFrame) -> DataFrame:
    """Subtract ``consumed`` from ``stock`` and add it to ``units_sold``; both widen to bigint."""
    consumed = F.col("consumed")
    return inventory.withColumns(
        {
            "stock": F.col("stock") - consumed,
            "units_sold": F.col("units_sold") + consumed,
        }
    )


def stockout_alerts(
    paid_orders: DataFrame, lines: DataFrame, inventory: DataFrame, as_of: datetime
) -> DataFrame:
    """Create an alert for each unalerted product whose stock an order reduces to exactly zero.

    Orders are applied by date, nulls last. The result includes the order that triggered the alert.
    """
    unalerted_stock = inventory.filter("stock > 0 and empty_date is null").select(
        "prod_id", "stock"
    )
    sales = lookup_join(
        sum_ordered_quantities(paid_orders, lines, "orderdate"),
        unalerted_stock,
        "prod_id",
    )
    window = BlockWindow(["prod_id"], [F.asc_nulls_last("orderdate"), "orderid"])
    alert_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    return (
        window.running_total(sales, F.col("quantity"), "booked")
        .filter("booked = stock")
        .select("prod_id", alert_ts.alias("empty_date"), "orderid")
    )
