"""Changes to saved carts: customer edits and guest cart merges at login."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.functions.events import (
    EVENT_ORDER,
    select_distinct_events,
    latest_per_key,
)
from cinetill.functions.money import line_price
from cinetill.operators.carts import select_open_carts
from cinetill.operators.guest_carts import CART_EDIT_KINDS, get_carts_at_login
from cinetill.operators.inventory import sum_ordered_quantities
from cinetill.operators.pricing import select_list_prices, recalculate_order_amounts
from cinetill.plans.joins import lookup_join, semi_join
from cinetill.plans.lineage import materialize
from cinetill.plans.ordering import BlockWindow
from cinetill.schemas import LINE_KEY
from cinetill.sources.changes import Change, Update, Upsert


@dataclass(frozen=True)
class CartEditResult:
    """The cart ``lines`` targeted by requests, and the ``rejected`` requests with their reason.

    A line is ``written`` if a request changed it, and quantity 0 marks it as deleted.
    """

    lines: DataFrame
    rejected: DataFrame

    def changes(self, orders: DataFrame, saved_lines: DataFrame) -> dict[str, Change]:
        """Build the order line upsert and the order amount update for these edits."""
        changed_lines = self.lines.filter("written").select(
            *LINE_KEY, "price", "quantity"
        )
        line_upsert = Upsert(
            changed_lines, LINE_KEY, remove_when=F.col("quantity") == 0
        )
        amount_update = build_order_amount_update(line_upsert, orders, saved_lines)
        return {"orderdetail": line_upsert, "shop_orders": amount_update}


def build_order_amount_update(
    line_upsert: Upsert, orders: DataFrame, saved_lines: DataFrame
) -> Update:
    """Recalculate the amounts of the affected orders from their post-upsert lines."""
    lines = line_upsert.applied_to(semi_join(saved_lines, line_upsert.rows, "orderid"))
    updated_orders = recalculate_order_amounts(
        semi_join(orders, line_upsert.rows, "orderid"), lines
    )
    return Update(
        updated_orders.select("orderid", "netamount", "totalamount"), "orderid"
    )


def offers(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each product's list price and stock; stock is null if it is not tracked."""
    return select_list_prices(products).join(
        inventory.select("prod_id", "stock"), "prod_id", "left"
    )


def edit_saved_carts(
    requests: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
) -> CartEditResult:
    """Apply customers' "add" and "set" requests to their carts in order, at list prices.

    An add increments a line's quantity. A set overwrites an existing line's quantity (0 deletes
    it) and is a no-op for an absent line. Requests that would exceed the stock are rejected.
    """
    valid_requests = requests.filter(
        "customerid is not null and (kind = 'add' or quantity >= 0)"
    )
    edits = select_distinct_events(
        valid_requests, CART_EDIT_KINDS, "customerid", "prod_id", "kind", "quantity"
    )
    carts = select_open_carts(orders)
    saved_quantities = sum_ordered_quantities(carts, lines).withColumnRenamed(
        "quantity", "saved"
    )
    edits = lookup_join(
        lookup_join(edits, carts, "customerid"), offers(products, inventory), "prod_id"
    )
    edits = lookup_join(edits, saved_quantities, LINE_KEY, "left").fillna({"saved": 0})
    evaluated_edits = materialize(
        evaluate_edits(edits, BlockWindow(LINE_KEY, EVENT_ORDER))
    )

    final_lines = evaluated_edits.groupBy(*LINE_KEY, "list_price").agg(
        F.max(F.struct(*EVENT_ORDER, "after"))["after"].alias("quantity"),
        F.count("reason").alias("rejected"),
        F.bool_or("written").alias("written"),
    )
    price = line_price(F.col("list_price"), F.col("quantity")).alias("price")
    return CartEditResult(
        lines=materialize(
            final_lines.select(*LINE_KEY, "quantity", price, "rejected", "written")
        ),
        rejected=evaluated_edits.filter("reason is not null").select(
            *EVENT_ORDER, "customerid", *LINE_KEY, "kind", "quantity", "reason"
        ),
    )


def merge_guest_carts(
    requests: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
) -> CartEditResult:
    """Merge each guest cart into the saved cart of the customer who logs in.

    The guest quantity overwrites the saved one; across sessions, the latest login takes precedence.
    Unknown products and quantities that exceed the stock are rejected.
    """
    guest_lines = lookup_join(
        get_carts_at_login(requests, inventory), select_open_carts(orders), "customerid"
    )
    reason = F.when(F.col("listed").isNull(), "unknown_product").when(
        F.col("quantity") > F.col("stock"), "no_stock"
    )
    validated_lines = materialize(
        lookup_join(
            guest_lines, offers(products, inventory), "prod_id", "left"
        ).withColumn("reason", reason)
    )
    accepted_lines = validated_lines.filter("reason is null")
    latest_lines = latest_per_key(
        accepted_lines, LINE_KEY, "session_id", "quantity", "list_price"
    )
    existing_keys = semi_join(
        lines.select(*LINE_KEY), accepted_lines, LINE_KEY
    ).distinct()
    merged = latest_lines.join(
        existing_keys.withColumn("replaced", F.lit(True)), list(LINE_KEY), "left"
    )
    merged = merged.select(
        *LINE_KEY,
        "session_id",
        "quantity",
        line_price(F.col("list_price"), F.col("quantity")).alias("price"),
        F.col("replaced").isNull().alias("inserted"),
        F.lit(True).alias("written"),
    )
    return CartEditResult(
        lines=materialize(merged),
        rejected=validated_lines.filter("reason is not null").select(
            "session_id", "customerid", *LINE_KEY, "quantity", "reason"
        ),
    )


def evaluate_edits(edits: DataFrame, window: BlockWindow) -> DataFrame:
    """Add the resulting quantity (``after``), a rejection ``reason`` and ``written`` to each edit.

    ``window`` orders the edits of each line, which starts at its ``saved`` quantity. A "login"
    is a set that also applies to an absent line; a set with a null or negative quantity is a no-op.

    Edits are not replayed sequentially, because they may be heavily skewed towards one line. A
    line's presence depends only on the last preceding insert or removal, and its quantity only on
    the last applied set and the number of adds since. Both are running aggregates.
    """
    kind = F.col("kind")
    quantity = F.col("quantity")
    stock = F.col("stock")
    is_add, is_login = kind == "add", kind == "login"
    is_set = (kind == "set") & (quantity >= 0).eqNullSafe(True)

    def in_stock(units):
        return stock.isNull() | (units <= stock)

    is_upsert = (is_add & in_stock(F.lit(1))) | (is_login & in_stock(quantity))
    is_delete = is_set & (quantity == 0)
    presence_event = F.when(
        is_upsert | is_delete, F.struct(*window.order, is_upsert.alias("entered"))
    )
    with_state = window.preceding(
        window.cut(edits),
        sums={"adds": is_add.cast("int")},
        maxima={"last_move": presence_event},
    )

    is_applicable_set = is_login | (
        is_set & F.coalesce("last_move.entered", F.col("saved") > 0)
    )
    is_overwrite = is_applicable_set & (is_delete | in_stock(quantity))
    overwrite_event = F.when(is_overwrite, F.struct(*window.order, "quantity", "adds"))
    with_state = window.preceding(with_state, maxima={"last_set": overwrite_event})

    base_quantity = F.coalesce("last_set.quantity", "saved")
    requested_quantity = (
        base_quantity + F.col("adds") - F.coalesce("last_set.adds", F.lit(0))
    )
    previous_quantity = F.greatest(base_quantity, F.least(requested_quantity, stock))
    is_increment = is_add & in_stock(previous_quantity + 1)
    is_rejected = (is_add & ~is_increment) | (is_applicable_set & ~is_overwrite)
    return with_state.select(
        *edits.columns,
        F.when(is_overwrite, quantity)
        .when(is_increment, previous_quantity + 1)
        .otherwise(previous_quantity)
        .alias("after"),
        F.when(is_rejected, "no_stock").alias("reason"),
        (is_overwrite | is_increment).alias("written"),
    )
