"""Validate line changes against stored order lines, emulating key constraints.

A change's validity depends on earlier changes, but no sequential replay is needed. A line exists
after an insert and is absent after a delete, whether or not that change was accepted. The latest
insert or delete therefore determines existence, and the latest accepted change determines price.
Both are running maxima, which ``BlockWindow`` distributes across tasks even for a single hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.functions.events import EVENT_ORDER
from cinetill.operators.orders import validate_line_changes
from cinetill.plans.joins import lookup_join, semi_join
from cinetill.plans.lineage import materialize
from cinetill.plans.narrowing import filter_by_keys
from cinetill.plans.ordering import BlockWindow
from cinetill.schemas import LINE_KEY


def validate_against_lines(
    changes: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
) -> DataFrame:
    """Deduplicate line changes and validate them in event order, adding a rejection ``reason``.

    The reasons, by precedence: "no_order", "no_product", "no_stock", "line_exists" for an insert
    and "no_line" for an update or delete. A line comprises all rows for an order and product.
    ``old_price`` is their actual total before the change; the value in the feed is ignored.
    """
    stock_checked = validate_line_changes(changes, inventory).drop("old_price")
    joined = lookup_join(
        stock_checked,
        orders.selectExpr("orderid", "true as ordered"),
        "orderid",
        "left",
    )
    joined = lookup_join(
        joined, products.selectExpr("prod_id", "true as listed"), "prod_id", "left"
    )
    reason = (
        F.when(F.col("ordered").isNull(), "no_order")
        .when(F.col("listed").isNull(), "no_product")
        .otherwise(F.col("reason"))
    )
    kind = F.col("kind")
    column_updates = {
        "reason": reason,
        "new_price": F.when(kind != "delete", F.col("new_price")),
    }
    prevalidated = materialize(
        joined.withColumns(column_updates).select(stock_checked.columns)
    )

    eligible = prevalidated.filter("reason is null")
    stored_lines = filter_by_keys(lines, eligible, LINE_KEY).groupBy(*LINE_KEY)
    stored_lines = stored_lines.agg(
        F.lit(True).alias("stored"), F.sum("price").alias("stored_price")
    )
    window = BlockWindow(LINE_KEY, EVENT_ORDER)
    blocks = window.cut(lookup_join(eligible, stored_lines, LINE_KEY, "left"))

    existence_update = _latest_value_struct(kind != "update", kind == "insert")
    blocks = window.preceding(blocks, maxima={"switch": existence_update})
    line_exists = F.coalesce("switch.value", "stored", F.lit(False))
    line_state = F.when(line_exists, "line_exists").otherwise("no_line")
    conflict_reason = F.when(line_exists == (kind == "insert"), line_state)
    price_update = _latest_value_struct(F.col("reason").isNull(), F.col("new_price"))
    blocks = window.preceding(
        blocks.withColumn("reason", conflict_reason), maxima={"write": price_update}
    )
    old_price = F.nvl2("write", "write.value", "stored_price").alias("old_price")
    validated = blocks.select(*prevalidated.columns, old_price)
    return validated.unionByName(
        prevalidated.filter("reason is not null"), allowMissingColumns=True
    )


def summarize_changed_orders(
    validated: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return change counts, amounts and line totals for each order in the validated changes."""
    counts = validated.groupBy("orderid").agg(
        F.count_if(F.col("reason").isNull()).alias("applied"),
        F.count("reason").alias("rejected"),
    )
    totals = semi_join(lines, validated, "orderid").groupBy("orderid")
    totals = totals.agg(
        F.count("*").alias("line_count"), F.sum("price").alias("line_net")
    )
    amounts = counts.join(
        orders.select("orderid", "netamount", "totalamount"), "orderid"
    )
    return amounts.join(totals, "orderid", "left").fillna(0, ["line_count", "line_net"])


def _latest_value_struct(condition: Column, value: Column) -> Column:
    """Wrap ``value`` in a struct whose maximum is the latest event matching ``condition``."""
    return F.when(condition, F.struct(*EVENT_ORDER, value.alias("value")))
