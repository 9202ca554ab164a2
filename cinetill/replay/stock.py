"""Compute the stock updates each customer needs to account for other customers' purchases.

A product's stock is checked only when a customer edits its line or checks out. Each update is placed
just before the next check, so shifting a sale between the same two checks does not change it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.plans.joins import lookup_join
from cinetill.plans.ordering import BlockWindow

STOCK_CHECK_AGGREGATES = {"looks": F.count, "first": F.min, "last": F.max}

# Maximum number of best sellers to track, and their potential sales threshold. Performance only.
_WATCHED, _MANY_SALES = 100, 200


def looks(turn: Column) -> Column:
    """Aggregate stock checks into a struct of their count, first turn and last turn."""
    return F.struct(
        *(
            agg_func(turn).alias(name)
            for name, agg_func in STOCK_CHECK_AGGREGATES.items()
        )
    )


def find_contested_products(claims: DataFrame) -> DataFrame:
    """Find products whose stock could drop below the largest requested quantity (``wanted``).

    Sales of other products cannot affect an outcome. ``sales`` is an upper bound on the sale count.
    """
    by_product = claims.filter("stock > 0").groupBy("prod_id", "stock")
    return by_product.agg(
        F.max("quantity").alias("wanted"),
        F.expr("sum(if(buys, in_all, 0)) as in_all"),
        F.expr("sum(if(buys, sales, 0)) as sales"),
    ).filter("in_all > 0 and stock - in_all < wanted")


def extract_sales(records: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the quantities sold per payment, for both edited products and unedited cart lines."""
    sale_columns = ["customerid", "turn", "prod_id", "quantity"]
    payments = records.filter("record = 'payment'").select("orderid", "turn")
    unedited_sales = lookup_join(claims, payments, "orderid")
    return (
        records.filter("record = 'sale'")
        .select(sale_columns)
        .union(unedited_sales.select(sale_columns))
    )


def extract_contested_sales(
    records: DataFrame, claims: DataFrame, contested_products: DataFrame
) -> DataFrame:
    """Return sales of contested products, with their initial ``stock`` and ``wanted`` quantity."""
    products = contested_products.select("prod_id", "stock", "wanted")
    return lookup_join(extract_sales(records, claims), products, "prod_id")


def compute_stock_levels(sales: DataFrame, hot_product_ids: Sequence[int]) -> DataFrame:
    """Compute the stock ``left`` after each sale that leaves less than the largest request."""
    remaining = F.greatest(F.col("stock") - F.col("sold"), F.lit(0))
    return (
        BlockWindow(["prod_id"], ["turn"], hot_product_ids)
        .running_total(sales, F.col("quantity"), "sold")
        .filter(
            (F.col("sold") - F.col("quantity") < F.col("stock"))
            & (remaining < F.col("wanted"))
        )
        .select(
            "prod_id",
            "turn",
            remaining.alias("left"),
            F.length(F.bin(remaining)).alias("digits"),
        )
    )


class StockoutEstimator:
    """Estimates when best sellers run out of stock, for passes whose sales do not exhaust it.

    Customers do not buy a product after receiving its stockout update. If an earlier sale is then
    reverted, the product appears never to run out, so all later buyers would be replayed, only to be
    reverted in the next pass. Extrapolating a slightly later stockout from the sales rate avoids this.
    """

    def __init__(self, contested_products: DataFrame):
        high_volume_products = contested_products.filter(F.col("sales") > _MANY_SALES)
        best_sellers = high_volume_products.orderBy(F.desc("sales"), "prod_id").limit(
            _WATCHED
        )
        self._watched = [row.prod_id for row in best_sellers.collect()]
        # The latest (estimated turn, step size) for each product that sold out in some pass.
        self._last: dict[int, tuple[int, int]] = {}

    def guess(self, sales: DataFrame) -> dict[int, int]:
        """Estimate stockout turns by product. Step sizes grow, so bad estimates expire quickly."""
        if not self._watched:
            return {}
        by_product = sales.filter(F.col("prod_id").isin(self._watched)).groupBy(
            "prod_id", "stock"
        )
        sales_stats = by_product.agg(
            F.sum("quantity"), F.min("turn"), F.max("turn")
        ).collect()
        previous_estimates, self._last = self._last, {}
        for prod_id, stock, units_sold, first_turn, last_turn in sales_stats:
            span = last_turn - first_turn + 1
            if units_sold >= stock:
                self._last[prod_id] = (0, 0)
            elif prod_id in previous_estimates:
                turn, step_size = previous_estimates[prod_id]
                step_size = max(
                    4 * step_size,
                    2 * (stock - units_sold + 10) * span // units_sold + 1,
                )
                if step_size <= 2 * span:
                    self._last[prod_id] = (max(turn, last_turn) + step_size, step_size)
        return {
            prod_id: turn
            for prod_id, (turn, step_size) in self._last.items()
            if step_size
        }

    def give_up(self) -> None:
        """Clear the estimates so the next pass uses actual sales only."""
        self._last = {}


def with_stockouts(levels: DataFrame, stockout_turns: Mapping[int, int]) -> DataFrame:
    """Append a zero stock level for each given product at its stockout turn."""
    if not stockout_turns:
        return levels
    values_sql = ", ".join(
        f"({prod_id}L, {turn}L, 0L, 1)" for prod_id, turn in stockout_turns.items()
    )
    return levels.union(levels.sparkSession.sql(f"values {values_sql}"))


def build_stock_updates(levels: DataFrame, claims: DataFrame) -> DataFrame:
    """Build per-customer updates for sales that leave less stock than the customer may request."""
    # Bit length is part of the join key to avoid matching a best seller's every sale to every buyer.
    bit_lengths = F.explode(F.sequence(F.lit(1), F.length(F.bin("quantity"))))
    is_unedited = F.col("orderid").isNotNull()
    return (
        lookup_join(
            claims.withColumn("digits", bit_lengths), levels, ["prod_id", "digits"]
        )
        .withColumn(
            "turn",
            F.least(_next_stock_check("edits"), _next_stock_check("checkouts")) - 1,
        )
        .filter((F.col("left") < F.col("quantity")) & F.col("turn").isNotNull())
        .groupBy(
            "customerid",
            "orderid",
            F.when(~is_unedited, F.col("prod_id")).alias("prod_id"),
            F.when(~is_unedited, F.col("turn")).alias("told"),
        )
        .agg(
            F.min(F.when(is_unedited, 0).otherwise(F.col("left"))).alias("quantity"),
            F.min("turn").alias("turn"),
        )
        .drop("told")
        .withColumn("kind", F.lit("stock"))
    )


def _next_stock_check(name: str) -> Column:
    """Return the earliest possible turn of a stock check after a sale, or null if none follows."""
    turn = F.col("turn")
    check_count, first_turn, last_turn = (
        F.col(name)[field] for field in STOCK_CHECK_AGGREGATES
    )
    next_turn_in_range = F.when(check_count == 2, last_turn).otherwise(turn + 1)
    return F.when(turn < first_turn, first_turn).when(
        turn < last_turn, next_turn_in_range
    )
