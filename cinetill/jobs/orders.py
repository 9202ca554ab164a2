"""Jobs that maintain order line prices, order amounts, promotions and statuses."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cinetill.functions.events import EVENT_ORDER
from cinetill.jobs import ACCOUNTING_DATE, leaves_no_scratch, read_pending_events
from cinetill.operators import orders, pricing, promotions
from cinetill.operators.line_commits import (
    summarize_changed_orders,
    validate_against_lines,
)
from cinetill.plans.joins import union_all
from cinetill.plans.lineage import materialize, temporary_results
from cinetill.schemas import LINE_KEY
from cinetill.sources.buckets import orders_and_lines
from cinetill.sources.changes import Append, Update
from cinetill.sources.store import load_tables


def merge_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate order lines into one row per order and product."""
    return pricing.merge_duplicate_lines(load_tables(spark, data_dir)["orderdetail"])


def reprice_lines(
    spark: SparkSession, data_dir: str, *, as_of_year: int = ACCOUNTING_DATE.year
) -> DataFrame:
    """Reprice each order line by deflating the current list price to the order year."""
    snapshot = load_tables(spark, data_dir)
    return pricing.reprice_lines(
        *snapshot.read("orderdetail", "shop_orders", "products"), as_of_year
    )


def fill_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing net and tax-inclusive order amounts from the stored line prices."""
    filled_orders = pricing.fill_order_amounts(
        *orders_and_lines(load_tables(spark, data_dir))
    )
    return filled_orders.select("orderid", "netamount", "totalamount", "filled")


def backfill_order_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of_year: int = ACCOUNTING_DATE.year,
) -> DataFrame:
    """Merge and reprice all order lines, fill missing order amounts, and publish both tables."""
    snapshot = load_tables(spark, data_dir)
    existing_orders = snapshot["shop_orders"]
    merged_lines = pricing.merge_duplicate_lines(snapshot["orderdetail"])
    repriced_lines = pricing.reprice_lines(
        merged_lines, existing_orders, snapshot["products"], as_of_year
    )
    staged = snapshot.branch(out_dir, "backfill_order_prices").stage(
        {"orderdetail": repriced_lines.select(*LINE_KEY, "price", "quantity")}
    )
    filled_orders = materialize(
        pricing.fill_order_amounts(existing_orders, staged["orderdetail"])
    )
    staged.publish({"shop_orders": filled_orders.select(existing_orders.columns)})
    return filled_orders.select(
        "orderid", "line_count", "netamount", "totalamount", "filled"
    )


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose stored amounts differ from the totals computed from their lines."""
    return pricing.reconcile_order_totals(
        *orders_and_lines(load_tables(spark, data_dir))
    )


@leaves_no_scratch
def apply_promotions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    legacy: bool = False,
) -> DataFrame:
    """Store each customer's latest promotion and apply it to their open cart prices and totals.

    ``legacy`` matches the legacy system: a promotion of 1 means 100%, and placed orders are also
    repriced.
    """
    snapshot = load_tables(spark, data_dir)
    latest_promos = promotions.get_latest_promotions(
        snapshot["account_events"], snapshot["customers"]
    )
    repricing = promotions.apply_promotions(
        latest_promos, *snapshot.read("shop_orders", "orderdetail", "products"), legacy
    )
    snapshot.branch(out_dir, "apply_promotions").publish(repricing.changes())
    return repricing.carts


def apply_line_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update order amounts from line inserts, updates and deletes, validated against stock."""
    snapshot = load_tables(spark, data_dir)
    changes = read_pending_events(snapshot, "order_changes", "order_totals_seen")
    validated_changes = orders.validate_line_changes(changes, snapshot["inventory"])
    totals = materialize(
        orders.apply_line_changes(validated_changes, snapshot["shop_orders"])
    )
    snapshot.branch(out_dir, "apply_line_changes").publish(
        {
            "shop_orders": Update(
                totals.select("orderid", "netamount", "totalamount"), "orderid"
            ),
            "rejected_line_changes": Append(
                validated_changes.filter("reason is not null")
            ),
            "order_totals_seen": Append(validated_changes.select(*EVENT_ORDER)),
        }
    )
    return totals


def merge_line_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the order lines table.

    Returns the merged table with the ID of the event that wrote each line. Changes that exceed
    stock or have no product are written to ``rejected_line_merges``.
    """
    snapshot = load_tables(spark, data_dir)
    validated_changes = orders.validate_line_changes(
        snapshot["order_changes"], snapshot["inventory"]
    )
    merge, rejected_changes = orders.merge_line_changes(validated_changes)
    line_merge = replace(merge, rows=merge.rows.drop("event_id"))
    snapshot.branch(out_dir, "merge_line_changes").publish(
        {"orderdetail": line_merge, "rejected_line_merges": rejected_changes}
    )
    return merge.applied_to(snapshot["orderdetail"])


def commit_line_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Atomically update order lines and order amounts, enforcing key and stock constraints.

    Changes are appended to ``committed_line_changes`` with the previous price, or to
    ``rejected_line_commits`` with a reason. The processed-event ledger is shared with
    ``apply_line_changes`` and its streaming version, so no change is applied to an amount twice.
    Returns a summary of each order referenced by the changes.
    """
    snapshot = load_tables(spark, data_dir)
    tables = snapshot.read("shop_orders", "orderdetail", "products", "inventory")
    with temporary_results(spark):
        changes = read_pending_events(snapshot, "order_changes", "order_totals_seen")
        validated_changes = materialize(validate_against_lines(changes, *tables))
        accepted_changes = validated_changes.filter("reason is null")
        line_merge, _ = orders.merge_line_changes(accepted_changes)
        totals = orders.apply_line_changes(accepted_changes, snapshot["shop_orders"])
        published = snapshot.branch(out_dir, "commit_line_changes").publish(
            {
                "orderdetail": replace(
                    line_merge, rows=line_merge.rows.drop("event_id")
                ),
                "shop_orders": Update(totals.drop("applied", "rejected"), "orderid"),
                "committed_line_changes": Append(accepted_changes.drop("reason")),
                "rejected_line_commits": Append(
                    validated_changes.dropna(subset="reason").drop("old_price")
                ),
                "order_totals_seen": Append(validated_changes.select(*EVENT_ORDER)),
            }
        )
    outcomes = union_all(
        published.read("committed_line_changes", "rejected_line_commits"), True
    )
    return summarize_changed_orders(
        outcomes, *published.read("shop_orders", "orderdetail")
    )


def set_order_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the latest status change to each order without charging the customer."""
    snapshot = load_tables(spark, data_dir)
    updated_orders = orders.set_order_status(
        snapshot["order_changes"], snapshot["shop_orders"]
    )
    status_update = Update(updated_orders.select("orderid", "status"), "orderid")
    snapshot.branch(out_dir, "set_order_status").publish({"shop_orders": status_update})
    return updated_orders
