"""Per-customer discounts on open carts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.functions.events import latest_per_key
from cinetill.functions.money import line_price, percent_of
from cinetill.operators.pricing import select_list_prices, recalculate_order_amounts
from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize
from cinetill.schemas import LINE_KEY
from cinetill.sources.changes import Change, Update, Upsert


@dataclass(frozen=True)
class RepricingResult:
    """The applied ``promos``, the repriced ``lines`` and the ``carts`` with recalculated totals."""

    promos: DataFrame
    lines: DataFrame
    carts: DataFrame

    def changes(self) -> dict[str, Change]:
        """Return the changes that persist the repricing, keyed by table name."""
        amounts = self.carts.select("orderid", "netamount", "totalamount")
        return {
            "customers": Update(self.promos, "customerid"),
            "orderdetail": Upsert(self.lines, LINE_KEY),
            "shop_orders": Update(amounts, "orderid"),
        }


def get_latest_promotions(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the latest promotion event for each existing customer."""
    latest = latest_per_key(
        events.filter(F.col("kind") == "promo"), ["customerid"], "promo"
    )
    return latest.join(customers, "customerid", "left_semi")


def discounted_price() -> Column:
    """Discount a line's list price by ``promo`` percent; unknown products keep the line's price."""
    full_price = line_price(F.col("list_price"), F.col("quantity"))
    promo_price = percent_of(full_price, 100 - F.col("promo").cast("int"))
    return F.when(F.col("listed"), promo_price).otherwise(F.col("price"))


def discount_lines(
    promo_orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Reprice the lines of the given orders using each order's ``promo``."""
    promo_lines = lookup_join(lines, promo_orders.select("orderid", "promo"), "orderid")
    with_list_prices = lookup_join(
        promo_lines, select_list_prices(products), "prod_id", "left"
    )
    return with_list_prices.withColumn("price", discounted_price()).select(
        lines.columns
    )


def apply_promotions(
    promos: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    legacy: bool = False,
) -> RepricingResult:
    """Discount each customer's open carts by their ``promo`` percent and recalculate the totals.

    Discounts apply to the list price, so they never compound; lines of unknown products keep their
    price. ``legacy`` reproduces the old accounting behaviour, in which a promo of 1 meant 100%, a
    null promo set prices to null, and the lines of placed orders were repriced too.
    """
    promo = F.col("promo") if legacy else F.coalesce("promo", F.lit(0)).cast("smallint")
    promos = promos.select("customerid", promo.alias("promo"))
    is_cart = F.col("status").isNull()
    eligible_orders = orders if legacy else orders.filter(is_cart)
    promo_orders = materialize(lookup_join(eligible_orders, promos, "customerid"))
    with_promo_percent = promo_orders.withColumn(
        "promo", F.col("promo") * (100 if legacy else 1)
    )
    repriced_lines = materialize(discount_lines(with_promo_percent, lines, products))
    carts = (
        recalculate_order_amounts(promo_orders.filter(is_cart), repriced_lines)
        .filter("line_count > 0")
        .select(
            "orderid", "customerid", "promo", "line_count", "netamount", "totalamount"
        )
    )
    return RepricingResult(promos, repriced_lines, carts)
