"""Customer activity by city. City matching is case- and whitespace-sensitive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.functions.dates import in_month
from cinetill.plans.joins import lookup_join


def count_distinct_cities(
    customers: DataFrame, orders: DataFrame, month: str, card_type: str
) -> DataFrame:
    """Count distinct cities of ``card_type`` holders who created an order in a ``YYYYMM`` month."""
    cardholders = customers.filter(F.col("creditcardtype") == card_type)
    buyer_ids = (
        orders.filter(in_month(F.col("orderdate"), month))
        .select("customerid")
        .distinct()
    )
    active_customers = cardholders.join(buyer_ids, "customerid", "left_semi")
    return active_customers.agg(F.count_distinct("city").alias("cities"))


def summarize_city_activity(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    cities: Sequence[str] | None = None,
) -> DataFrame:
    """Count customers, orders and order lines per city, optionally limited to ``cities``."""
    customer_cities = customers.select("customerid", "city").dropna()
    if cities is not None:
        customer_cities = customer_cities.filter(F.col("city").isin(*cities))
        orders = lookup_join(orders, customer_cities, "customerid", "left_semi")
        lines = lookup_join(lines, orders, "orderid", "left_semi")
        # Add placeholder rows so requested cities without customers appear with zero counts.
        city_column = F.explode(F.lit(list(cities)).cast("array<string>")).alias("city")
        placeholders = customers.sparkSession.range(1, numPartitions=1).select(
            city_column
        )
        customer_cities = customer_cities.unionByName(
            placeholders, allowMissingColumns=True
        )

    per_order = lines.groupBy("orderid").agg(F.count("*").alias("lines"))
    per_customer = (
        orders.join(per_order, "orderid", "left")
        .groupBy("customerid")
        .agg(F.count("*").alias("orders"), F.sum("lines").alias("lines"))
    )
    return (
        customer_cities.join(per_customer, "customerid", "left")
        .groupBy("city")
        .agg(
            F.count("customerid").alias("customer_count"),
            F.sum("orders").alias("order_count"),
            F.sum("lines").alias("line_count"),
        )
        .fillna(0)
    )
