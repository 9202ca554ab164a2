"""Saved carts: orders with a null status. If a customer has several, the lowest id is active."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.functions.money import CART_TAX_PERCENT, MONEY_TYPE, TAX_RATE_TYPE
from cinetill.plans.joins import lookup_join, union_all, anti_join
from cinetill.plans.ordering import assign_ids, get_max_id


def select_open_carts(orders: DataFrame, *columns: str) -> DataFrame:
    """Select each customer's active cart: ``customerid``, ``orderid`` and the given ``columns``."""
    carts_by_customer = orders.filter(
        "status is null and customerid is not null"
    ).groupBy("customerid")
    if not columns:
        return carts_by_customer.agg(F.min("orderid").alias("orderid"))
    active_cart = F.min(F.struct("orderid", *columns)).alias("cart")
    return carts_by_customer.agg(active_cart).select("customerid", "cart.*")


def cart_contents(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    movies: DataFrame,
) -> DataFrame:
    """Return each customer's cart lines that have matching product, inventory and movie records."""
    products_with_titles = lookup_join(
        products, movies.select("movieid", "movietitle"), "movieid"
    )
    product_details = products_with_titles.join(inventory, "prod_id").select(
        "prod_id",
        "movietitle",
        F.col("price").alias("unit_price"),
        "description",
        "stock",
    )
    return lookup_join(
        lookup_join(lines, select_open_carts(orders), "orderid"),
        product_details,
        "prod_id",
    ).select(
        "customerid",
        "orderid",
        "prod_id",
        "movietitle",
        "quantity",
        F.col("price").alias("line_price"),
        "unit_price",
        "description",
        "stock",
    )


def cart_summary(orders: DataFrame, contents: DataFrame) -> DataFrame:
    """Count distinct products and units per cart from ``cart_contents``, including empty carts."""
    counts = contents.groupBy("orderid").agg(
        F.count_distinct("prod_id").alias("distinct_items"),
        F.sum("quantity").alias("units"),
    )
    return (
        select_open_carts(orders, "orderdate", "totalamount")
        .join(counts, "orderid", "left")
        .fillna({"distinct_items": 0, "units": 0})
        .select(
            "customerid",
            "orderid",
            "orderdate",
            "distinct_items",
            "units",
            "totalamount",
        )
    )


def select_order_ids(*tables: DataFrame) -> DataFrame:
    """Union the order ids of the given tables."""
    return union_all(table.select("orderid") for table in tables)


def last_orderid(
    orders: DataFrame, lines: DataFrame, high_watermark: int | None = None
) -> int:
    """Return the max order id across orders and lines, so new carts never inherit orphan lines.

    Files whose ids are all at most ``high_watermark``, a previously used id, are skipped.
    """
    used_ids = select_order_ids(orders, lines)
    if high_watermark is None:
        return get_max_id(used_ids, "orderid")
    newer_ids = used_ids.filter(F.col("orderid") > high_watermark)
    return newer_ids.agg(F.coalesce(F.max("orderid"), F.lit(high_watermark))).first()[0]


def build_empty_carts(cart_keys: DataFrame, order_date: Column) -> DataFrame:
    """Build order rows for new, empty carts from ``(customerid, orderid)`` rows."""
    zero = F.lit(0).cast(MONEY_TYPE)
    return cart_keys.select(
        "customerid",
        "orderid",
        order_date.cast("date").alias("orderdate"),
        zero.alias("netamount"),
        F.lit(CART_TAX_PERCENT).cast(TAX_RATE_TYPE).alias("tax"),
        zero.alias("totalamount"),
        F.lit(None).cast("string").alias("status"),
    )


def open_new_carts(
    customers: DataFrame, carts: DataFrame, used_ids: DataFrame, as_of: date
) -> DataFrame:
    """Create an empty cart for each customer not in ``carts``, with ids above ``used_ids``."""
    customers_without_cart = anti_join(
        customers.select("customerid").distinct(), carts, "customerid"
    )
    return build_empty_carts(
        assign_ids(customers_without_cart, used_ids, "orderid", ["customerid"]),
        F.lit(as_of),
    )
