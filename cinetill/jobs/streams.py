"""Streaming jobs that process all available input into a store and return the stored results.

Rerunning with the same ``out_dir`` resumes from the previous run and reads only new files. Set
``files_per_batch`` to process a backlog in micro-batches of that many files. To run a stream
continuously, call its ``start`` method instead; see ``cinetill.streaming``.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetill.jobs import ACCOUNTING_DATE
from cinetill.operators.sales import top_sales
from cinetill.sources.store import Snapshot, load_tables
from cinetill.streaming import accounts, carts, orders
from cinetill.streaming.runner import StoreStream, read_stream


def stream_order_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    in_state_store: bool = False,
) -> DataFrame:
    """Incrementally update order amounts from the stream of line changes.

    ``in_state_store`` keeps running totals in Spark's state store instead of incrementing the
    stored amounts.
    """
    snapshot = load_tables(spark, data_dir)
    target = snapshot.resume(out_dir)
    changes = read_stream(snapshot, "order_changes", files_per_batch)
    if in_state_store:
        return orders.running_order_totals(changes, target).catch_up(target)[
            "order_totals"
        ]
    return orders.order_totals(changes).catch_up(target)["order_totals"]


def stream_promotions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = 0,
) -> DataFrame:
    """Incrementally reprice open carts using each customer's latest promotion."""
    snapshot = load_tables(spark, data_dir)
    published = _run_stream(
        snapshot, "account_events", orders.promotions, out_dir, files_per_batch
    )
    return published["promoted_carts"]


def stream_top_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update each year's best sellers as order lines arrive.

    Raises ``ValueError`` if processed lines were rewritten, as they have no IDs to deduplicate on.
    """
    snapshot = load_tables(spark, data_dir)
    target = snapshot.resume(out_dir)
    folders = [basename(folder) for folder in snapshot.tables["orderdetail"].folders]
    if not set(target.progress.get("counted_folders", [])) <= set(folders):
        raise ValueError(
            "Order lines were rewritten after they were counted; use a new out_dir."
        )
    target = replace(target, progress={**target.progress, "counted_folders": folders})
    published = orders.movie_sales(
        read_stream(snapshot, "orderdetail", files_per_batch)
    ).catch_up(target)
    return top_sales(published["yearly_sales"])


def stream_guest_carts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update guest carts from the request stream and return item and unit counts per session."""
    snapshot = load_tables(spark, data_dir)
    published = _run_stream(
        snapshot, "store_requests", carts.guest_carts, out_dir, files_per_batch
    )
    lines_by_session = published["guest_cart_lines"].groupBy("session_id")
    return lines_by_session.agg(
        F.count("*").alias("distinct_items"), F.sum("quantity").alias("units")
    )


def stream_new_carts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    as_of: date = ACCOUNTING_DATE,
) -> DataFrame:
    """Create an empty cart with the next order ID for each incoming customer without a cart."""
    snapshot = load_tables(spark, data_dir)
    customer_stream = read_stream(
        snapshot, "customers", files_per_batch, all_versions=True
    )
    current_customers = (
        snapshot["customers"] if snapshot.tables["customers"].patches else None
    )
    return carts.new_carts(customer_stream, as_of, current_customers).catch_up(
        snapshot.resume(out_dir)
    )["new_carts"]


def stream_settlements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    hold_back_minutes: int = 0,
    more_to_come: bool = False,
) -> DataFrame:
    """Settle checkouts as they arrive and return stock and payments per product.

    Requests arriving up to ``hold_back_minutes`` late are still settled in event-time order.
    Buffered requests are settled at the end of the run unless ``more_to_come`` is set.
    """
    snapshot = load_tables(spark, data_dir)
    requests = read_stream(snapshot, "store_requests", files_per_batch)
    stream = carts.settlements(requests, snapshot, timedelta(minutes=hold_back_minutes))
    published = stream.catch_up(snapshot.resume(out_dir), more_to_come)
    return (
        published["inventory"]
        .withColumns(
            {name: F.col(name).cast("bigint") for name in ("stock", "units_sold")}
        )
        .join(published["product_payments"], "prod_id", "left")
        .fillna({"paid_orders": 0})
    )


def stream_account_balances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = 0,
) -> DataFrame:
    """Incrementally update customer balances from the stream of top-ups and profile changes.

    The event ledger is shared with ``top_up_balances``, so no event is applied twice.
    """
    snapshot = load_tables(spark, data_dir)
    stream = accounts.account_balances(
        read_stream(snapshot, "account_events", files_per_batch)
    )
    target = snapshot.resume(out_dir, *accounts.LEDGER_TABLES)
    return stream.catch_up(target)[accounts.STANDINGS]


def _run_stream(
    snapshot: Snapshot,
    table_name: str,
    build_stream: Callable[[DataFrame], StoreStream],
    out_dir: str | None,
    files_per_batch: int,
) -> Snapshot:
    return build_stream(read_stream(snapshot, table_name, files_per_batch)).catch_up(
        snapshot.resume(out_dir)
    )
