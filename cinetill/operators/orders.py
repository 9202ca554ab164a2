"""Orders: status reports, purchase histories, and applying change events to stored orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.functions.events import select_distinct_events, latest_per_key
from cinetill.functions.money import MONEY_TYPE, line_price, with_tax
from cinetill.operators.sales import filter_placed_orders
from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize
from cinetill.plans.ordering import BlockWindow
from cinetill.schemas import LINE_KEY
from cinetill.sources.changes import TOMBSTONE_COLUMN, Upsert

# The statuses of a placed order, in lifecycle order.
PAID = "Paid"
ORDER_STATUSES = (PAID, "Processed", "Shipped")

LINE_CHANGE_KINDS = ("insert", "update", "delete")


def paid_orders(orders: DataFrame) -> DataFrame:
    """Return orders that are paid but not yet processed."""
    return orders.filter(F.col("status") == PAID)


def count_orders_by_status(orders: DataFrame) -> DataFrame:
    """Count open carts and orders in each known status in a single scan."""
    status = F.col("status")
    conditions = {"cart": status.isNull()} | {
        name: status == name for name in ORDER_STATUSES
    }
    counts = orders.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return counts.unpivot([], list(conditions), "status", "n")


def order_lines(
    orders: DataFrame, lines: DataFrame, products: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return order lines with their customer, movie title and current unit price."""
    customer_lines = lookup_join(
        lines.drop("price"), orders.select("orderid", "customerid"), "orderid"
    )
    return lookup_join(
        customer_lines, _join_movie_titles(products, movies), "prod_id"
    ).select("customerid", "orderid", "prod_id", "movietitle", "price", "quantity")


def build_purchase_history(
    orders: DataFrame, lines: DataFrame, products: DataFrame, movies: DataFrame
) -> DataFrame:
    """Number each customer's placed orders, newest first, and nest their lines.

    Lines use current list prices, so they may not add up to the amount paid. The output has one
    row per order rather than per customer, which lets a reseller's history span many tasks.
    """
    placed_orders = filter_placed_orders(orders).filter(F.col("customerid").isNotNull())
    recency_window = BlockWindow(
        ["customerid"], [F.desc_nulls_last("orderdate"), "orderid"]
    )
    ranked_orders = recency_window.running_total(
        placed_orders.select("orderid", "customerid", "orderdate", "totalamount"),
        F.lit(1),
        "place",
    )
    line_item = F.struct(
        "prod_id",
        F.col("movietitle").alias("title"),
        "quantity",
        line_price(F.col("price"), F.col("quantity")).alias("amount"),
    )
    lines_with_titles = lookup_join(
        lines.drop("price"), _join_movie_titles(products, movies), "prod_id"
    )
    lines_by_order = (
        lookup_join(lines_with_titles, placed_orders.select("orderid"), "orderid")
        .groupBy("orderid")
        .agg(F.sort_array(F.collect_list(line_item)).alias("order_lines"))
    )
    return ranked_orders.join(lines_by_order, "orderid", "left").select(
        "orderid",
        "customerid",
        "place",
        "orderdate",
        "totalamount",
        F.coalesce("order_lines", F.array()).alias("order_lines"),
    )


def set_order_status(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the old and latest ``status`` of each existing order that has status changes."""
    latest = latest_per_key(
        changes.filter(F.col("kind") == "status"), ["orderid"], "new_status"
    )
    return orders.join(latest, "orderid").select(
        "orderid",
        "orderdate",
        F.col("status").alias("old_status"),
        F.col("new_status").alias("status"),
    )


def validate_line_changes(changes: DataFrame, inventory: DataFrame) -> DataFrame:
    """Deduplicate line changes and set ``reason`` to "no_stock" where quantity exceeds stock."""
    columns = ["kind", "orderid", "prod_id", "old_price", "new_price", "new_quantity"]
    line_changes = select_distinct_events(changes, LINE_CHANGE_KINDS, *columns)
    exceeds_stock = (F.col("kind") != "delete") & (
        F.col("new_quantity") > F.col("stock")
    )
    with_stock = lookup_join(
        line_changes, inventory.select("prod_id", "stock"), "prod_id", "left"
    )
    return with_stock.select(
        *line_changes.columns, F.when(exceeds_stock, "no_stock").alias("reason")
    )


def apply_line_changes(validated: DataFrame, orders: DataFrame) -> DataFrame:
    """Adjust order amounts by the price deltas of accepted line changes.

    Tax is rounded per change, matching one-at-a-time processing, so a total can drift by cents
    from the taxed sum of its lines.
    """
    is_accepted = F.col("reason").isNull()
    price_delta = F.coalesce("new_price", F.lit(0)) - F.coalesce("old_price", F.lit(0))

    def adjust_amount(column, delta):
        adjusted = F.col(column) + F.sum(F.when(is_accepted, delta))
        return (
            F.when(F.bool_or(is_accepted), adjusted)
            .otherwise(F.col(column))
            .cast(MONEY_TYPE)
        )

    amounts = orders.select("orderid", "netamount", "tax", "totalamount")
    return (
        lookup_join(validated, amounts, "orderid")
        .groupBy("orderid", "netamount", "totalamount")
        .agg(
            adjust_amount("netamount", price_delta).alias("net"),
            adjust_amount("totalamount", with_tax(price_delta, F.col("tax"))).alias(
                "total"
            ),
            F.count_if(is_accepted).alias("applied"),
            F.count("reason").alias("rejected"),
        )
        .drop("netamount", "totalamount")
        .withColumnsRenamed({"net": "netamount", "total": "totalamount"})
    )


def merge_line_changes(validated: DataFrame) -> tuple[Upsert, DataFrame]:
    """Split validated changes into an order line upsert and the rejected changes with reasons.

    The latest accepted change per order and product replaces all matching rows with one row that
    carries its ``event_id``, or removes them if it is a delete. A null ``prod_id`` is rejected.
    """
    reason = F.when(F.col("prod_id").isNull(), "no_product").otherwise(F.col("reason"))
    validated = validated.withColumn("reason", reason)
    accepted = validated.filter("reason is null").withColumnsRenamed(
        {"new_price": "price", "new_quantity": "quantity"}
    )
    latest = latest_per_key(accepted, LINE_KEY, "kind", "price", "quantity").select(
        *LINE_KEY,
        "price",
        "quantity",
        "event_id",
        (F.col("kind") == "delete").alias(TOMBSTONE_COLUMN)
    )
    return Upsert(
        materialize(latest), LINE_KEY, F.col(TOMBSTONE_COLUMN)
    ), validated.dropna(subset="reason")


def _join_movie_titles(products: DataFrame, movies: DataFrame) -> DataFrame:
    products_with_titles = lookup_join(
        products, movies.select("movieid", "movietitle"), "movieid"
    )
    return products_with_titles.select("prod_id", "movietitle", "price")
