"""Line prices and order amounts: deduplication, historical prices, totals and reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.functions.money import (
    MONEY_TYPE,
    deflate_price,
    line_price,
    to_money,
    with_tax,
)
from cinetill.plans.joins import lookup_join
from cinetill.schemas import LINE_KEY

YEARLY_INFLATION = 0.02


def select_list_prices(products: DataFrame) -> DataFrame:
    """Select each product's ``list_price``, with a ``listed`` flag to detect matches in joins."""
    return products.select(
        "prod_id", F.col("price").alias("list_price"), F.lit(True).alias("listed")
    )


def merge_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Merge lines into one per order and product, with total quantity and unweighted mean price."""
    # avg() keeps only six decimals, which can change the rounding when there are many duplicates.
    mean_price = to_money(F.try_divide(F.sum("price"), F.count("price")))
    return lines.groupBy(*LINE_KEY).agg(
        mean_price.alias("price"),
        F.sum("quantity").alias("quantity"),
        F.count("*").alias("merged_rows"),
    )


def reprice_lines(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    as_of_year: int,
    inflation_rate: float = YEARLY_INFLATION,
) -> DataFrame:
    """Price each line at the list price of ``as_of_year``, deflated to the year of its order.

    The unit price is rounded before it is multiplied by the quantity. A line whose order or
    product is unknown keeps its price and is not marked ``repriced``.
    """
    order_ages = orders.select(
        "orderid",
        (as_of_year - F.year("orderdate")).alias("age"),
        F.lit(True).alias("ordered"),
    )
    lines_with_age = lookup_join(lines, order_ages, "orderid", "left")
    joined = lookup_join(
        lines_with_age, select_list_prices(products), "prod_id", "left"
    )
    can_reprice = F.col("ordered").isNotNull() & F.col("listed").isNotNull()
    distinct_ages = order_ages.agg(F.collect_set("age")).first()[0]
    unit_price = deflate_price(
        F.col("list_price"), F.col("age"), inflation_rate, distinct_ages
    )
    historical_price = line_price(unit_price, F.col("quantity"))
    return joined.select(
        *LINE_KEY,
        "quantity",
        F.col("price").alias("old_price"),
        F.when(can_reprice, historical_price).otherwise(F.col("price")).alias("price"),
        can_reprice.alias("repriced"),
    )


def with_line_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each order's ``line_count``, ``unpriced_lines`` and ``line_net`` (null if no prices)."""
    totals = lines.groupBy("orderid").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("price").isNull()).alias("unpriced_lines"),
        F.sum("price").cast(MONEY_TYPE).alias("line_net"),
    )
    return orders.join(totals, "orderid", "left").fillna(
        {"line_count": 0, "unpriced_lines": 0}
    )


def fill_order_amounts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Recompute net and total if an order has lines and either is null, and mark it ``filled``."""
    net = F.col("netamount")
    total = F.col("totalamount")
    line_net = F.col("line_net")
    needs_fill = (F.col("line_count") > 0) & (net.isNull() | total.isNull())
    amounts = {
        "netamount": F.when(needs_fill, line_net).otherwise(net),
        "totalamount": F.when(needs_fill, with_tax(line_net, F.col("tax"))).otherwise(
            total
        ),
        "filled": needs_fill,
    }
    orders_with_totals = with_line_totals(orders, lines).withColumns(amounts)
    return orders_with_totals.select(*orders.columns, "line_count", "filled")


def recalculate_order_amounts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Recalculate each order's amounts from its lines. Orders without lines total zero."""
    net = F.when(F.col("line_count") > 0, F.col("line_net")).otherwise(
        F.lit(0).cast(MONEY_TYPE)
    )
    amounts = {"netamount": net, "totalamount": with_tax(net, F.col("tax"))}
    return (
        with_line_totals(orders, lines)
        .withColumns(amounts)
        .drop("line_net", "unpriced_lines")
    )


def reconcile_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders whose stored amounts differ from their line totals."""
    expected_net = F.coalesce("line_net", F.lit(0)).cast(MONEY_TYPE)
    expected_total = with_tax(expected_net, F.col("tax"))
    orders_with_amounts = orders.dropna(subset=["netamount", "totalamount", "tax"])
    differences = with_line_totals(orders_with_amounts, lines).select(
        "orderid",
        expected_net.alias("line_net"),
        expected_total.alias("line_total"),
        (F.col("netamount") - expected_net).cast(MONEY_TYPE).alias("net_gap"),
        (F.col("totalamount") - expected_total).cast(MONEY_TYPE).alias("total_gap"),
        "unpriced_lines",
    )
    return differences.filter("net_gap != 0 or total_gap != 0")
