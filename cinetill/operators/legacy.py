"""Reconciliation of legacy accounting calculations against the intended results.

Each rule returns ``subject_id``, ``intended`` and ``legacy``. Legacy amounts can be very large,
so they use the maximum decimal precision.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.operators.carts import select_open_carts
from cinetill.operators.pricing import select_list_prices
from cinetill.plans.joins import lookup_join, union_all

_AMOUNT_TYPE = "decimal(38,2)"


def find_discrepancies(rules: Mapping[str, DataFrame]) -> DataFrame:
    """Return rows where ``intended`` and ``legacy`` differ (null-safe), tagged by ``rule``."""
    comparisons = union_all(
        df.select(F.lit(rule).alias("rule"), "*") for rule, df in rules.items()
    )
    return comparisons.filter("not intended <=> legacy")


def compare_checkout_balances(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare balances after paying affordable carts; legacy also deducted whole units as cents."""
    balance = F.col("balance")
    total = F.col("totalamount")
    customer_carts = customers.join(
        select_open_carts(orders, "totalamount"), "customerid"
    )
    affordable_carts = customer_carts.filter(balance >= 100 * total)
    return affordable_carts.select(
        _comparison_columns(
            "customerid", balance - 100 * total, F.round(balance - 101 * total)
        )
    )


def compare_promotion_amounts(
    promos: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare promotional order totals; legacy read 1 as 100% and also repriced placed orders."""
    promo_orders = lookup_join(orders, promos, "customerid").select(
        "orderid", "status", "promo"
    )
    priced_lines = lookup_join(
        lookup_join(lines, promo_orders, "orderid"),
        select_list_prices(products),
        "prod_id",
    )
    list_amount = F.col("list_price") * F.col("quantity")
    promo = F.col("promo").cast("int")
    discounted = list_amount * (100 - F.coalesce(promo, F.lit(0))) * Decimal("0.01")
    in_cart = F.col("status").isNull()
    totals = priced_lines.groupBy("orderid").agg(
        F.sum(F.when(in_cart, F.round(discounted, 2)).otherwise(F.col("price"))).alias(
            "intended"
        ),
        F.sum(list_amount * (1 - promo)).alias("legacy"),
    )
    return totals.select(
        _comparison_columns("orderid", F.col("intended"), F.col("legacy"))
    )


def compare_guest_prices(products: DataFrame) -> DataFrame:
    """Compare each product's guest price; legacy truncated it to whole currency units."""
    return products.select(
        _comparison_columns("prod_id", F.col("price"), F.col("price").cast("bigint"))
    )


def _comparison_columns(
    id_column: str, intended: Column, legacy: Column
) -> list[Column]:
    return [
        F.col(id_column).alias("subject_id"),
        intended.cast(_AMOUNT_TYPE).alias("intended"),
        legacy.cast(_AMOUNT_TYPE).alias("legacy"),
    ]
