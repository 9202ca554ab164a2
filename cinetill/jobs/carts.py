"""Jobs for customer and guest carts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetill.functions.events import select_distinct_events
from cinetill.jobs import ACCOUNTING_DATE, leaves_no_scratch, read_pending_events
from cinetill.operators import cart_edits, carts, guest_carts
from cinetill.operators.pages import AccountPages
from cinetill.plans.joins import lookup_join
from cinetill.sources.changes import Append
from cinetill.sources.store import Snapshot, load_tables

CART_TABLES = ("shop_orders", "orderdetail", "products", "inventory")


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's open cart with its date and stored amounts."""
    orders = load_tables(spark, data_dir)["shop_orders"]
    return carts.select_open_carts(
        orders, "orderdate", "netamount", "tax", "totalamount"
    )


def cart_contents(
    spark: SparkSession,
    data_dir: str,
    *,
    customerids: Sequence[int] | DataFrame | None = None
) -> DataFrame:
    """Return cart lines with title, prices and stock for all or the specified customers."""
    snapshot = load_tables(spark, data_dir)
    if customerids is not None:
        return AccountPages(snapshot, customerids).cart_lines()
    return carts.cart_contents(*snapshot.read(*CART_TABLES, "movies"))


def cart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's cart for checkout: products, units and total."""
    snapshot = load_tables(spark, data_dir)
    contents = carts.cart_contents(*snapshot.read(*CART_TABLES, "movies"))
    return carts.cart_summary(snapshot["shop_orders"], contents)


@leaves_no_scratch
def open_new_carts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = ACCOUNTING_DATE
) -> DataFrame:
    """Append an empty cart to the orders table for each customer without an open cart."""
    snapshot = load_tables(spark, data_dir)
    customers, orders, order_lines = snapshot.read(
        "customers", "shop_orders", "orderdetail"
    )
    used_order_ids = carts.select_order_ids(orders, order_lines)
    new_carts = carts.open_new_carts(
        customers, orders.filter("status is null"), used_order_ids, as_of
    )
    snapshot.branch(out_dir, "open_new_carts").publish(
        {"shop_orders": Append(new_carts)}
    )
    return new_carts


@leaves_no_scratch
def edit_saved_carts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply pending edits to saved cart lines and amounts, rejecting edits that exceed stock."""
    snapshot = load_tables(spark, data_dir)
    requests = read_pending_events(
        snapshot, "store_requests", "cart_edits_seen"
    ).filter("customerid is not null")
    edits = cart_edits.edit_saved_carts(requests, *snapshot.read(*CART_TABLES))
    changes = edits.changes(snapshot["shop_orders"], snapshot["orderdetail"]) | {
        "rejected_cart_edits": Append(edits.rejected),
        "cart_edits_seen": Append(
            select_distinct_events(requests, guest_carts.CART_EDIT_KINDS)
        ),
    }
    snapshot.branch(out_dir, "edit_saved_carts").publish(changes)
    return edits.lines.drop("written")


@leaves_no_scratch
def merge_guest_carts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge guest carts, as of login, into the customers' saved carts."""
    snapshot = load_tables(spark, data_dir)
    edits = cart_edits.merge_guest_carts(*snapshot.read("store_requests", *CART_TABLES))
    changes = edits.changes(snapshot["shop_orders"], snapshot["orderdetail"])
    changes["rejected_guest_lines"] = edits.rejected
    snapshot.branch(out_dir, "merge_guest_carts").publish(changes)
    return edits.lines.drop("written")


def replay_guest_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay guest requests to compute the final lines of each cart."""
    snapshot = load_tables(spark, data_dir)
    return guest_carts.replay_guest_carts(
        snapshot["store_requests"], snapshot["inventory"]
    )


def guest_cart_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all guest cart lines with title, unit price, stock and amount due."""
    snapshot = load_tables(spark, data_dir)
    enriched_lines = lookup_join(
        _priced_guest_lines(snapshot), snapshot["movies"], "movieid", "left"
    )
    product_columns = [
        "prod_id",
        "movietitle",
        "description",
        F.col("price").alias("unit_price"),
        "stock",
    ]
    return enriched_lines.select("session_id", *product_columns, "quantity", "amount")


def guest_cart_quote(
    spark: SparkSession, data_dir: str, *, legacy: bool = False
) -> DataFrame:
    """Price each guest cart including tax, without charging for products with an inventory alert.

    ``legacy`` drops the cents from unit prices to match legacy accounting.
    """
    return guest_carts.quote_guest_carts(
        _priced_guest_lines(load_tables(spark, data_dir), legacy)
    )


def _priced_guest_lines(snapshot: Snapshot, legacy: bool = False) -> DataFrame:
    cart_lines = guest_carts.replay_guest_carts(
        snapshot["store_requests"], snapshot["inventory"]
    )
    return guest_carts.price_guest_lines(
        cart_lines, snapshot["products"], snapshot["inventory"], legacy
    )
