"""Streams that maintain guest cart lines, open carts for new customers and settle checkouts."""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.functions.events import EVENT_ORDER, turn
from cinetill.operators.carts import last_orderid, open_new_carts
from cinetill.operators.checkout import settle_orders
from cinetill.operators.guest_carts import (
    CART_EDIT_KINDS,
    GUEST_LINE_KEY,
    to_counter_events,
    select_guest_edits,
)
from cinetill.plans.joins import semi_join
from cinetill.plans.lineage import materialize
from cinetill.plans.narrowing import KeyFilter, filter_by_keys
from cinetill.sources.cart_index import (
    CART_INDEX_TABLE,
    build_cart_filter,
    with_cart_index,
)
from cinetill.sources.changes import Append, Upsert
from cinetill.sources.store import Snapshot
from cinetill.streaming.runner import StoreStream
from cinetill.streaming.state import (
    build_additive_upsert,
    compute_counter_changes,
    filter_since_oldest_event,
)

# The index of the carts that are eligible for checkout.
INITIAL_CART_INDEX_TABLE = "opening_carts_by_customer"


def guest_carts(requests: DataFrame) -> StoreStream:
    """Maintain ``guest_cart_lines``. Requests may arrive out of order."""

    def process_batch(batch_df: DataFrame, store: Snapshot):
        inventory = filter_by_keys(store["inventory"], batch_df, "prod_id")
        edits = materialize(to_counter_events(select_guest_edits(batch_df, inventory)))
        lines = compute_counter_changes(
            store, "guest_cart_edits", edits, GUEST_LINE_KEY
        )
        previous_quantity = F.lit(0)
        if "guest_cart_lines" in store:
            existing_lines = filter_by_keys(
                store["guest_cart_lines"], edits, GUEST_LINE_KEY
            )
            lines = lines.join(existing_lines, list(GUEST_LINE_KEY), "left")
            previous_quantity = F.coalesce("quantity", previous_quantity)
        quantity = F.coalesce("to", previous_quantity + F.col("by")).alias("quantity")
        lines = lines.select(*GUEST_LINE_KEY, quantity)
        return {
            "guest_cart_edits": Append(edits),
            "guest_cart_lines": Upsert(
                lines, GUEST_LINE_KEY, remove_when=F.col("quantity") == 0
            ),
        }

    edits = requests.filter(
        F.col("kind").isin(*CART_EDIT_KINDS) & F.col("customerid").isNull()
    )
    columns = [*EVENT_ORDER, *GUEST_LINE_KEY, "customerid", "kind", "quantity"]
    return StoreStream(
        "guest_carts", edits.select(columns), process_batch, drop_redelivered=True
    )


def new_carts(
    customers: DataFrame,
    as_of: date | None = None,
    current_customers: DataFrame | None = None,
) -> StoreStream:
    """Open a cart in ``shop_orders`` for each incoming customer without one; see ``new_carts``.

    Carts are dated ``as_of``, which defaults to the batch's processing date. If the stream may
    include customers who have since been deleted, pass the remaining ones as ``current_customers``.
    """
    id_tracker = _OrderIdTracker()

    def process_batch(batch_df: DataFrame, store: Snapshot):
        last_id = id_tracker.last(store)
        last_id_df = store.spark.range(last_id, last_id + 1, numPartitions=1).toDF(
            "orderid"
        )
        customer_filter = KeyFilter(batch_df, "customerid")
        eligible_customers = (
            batch_df
            if current_customers is None
            else customer_filter(current_customers)
        )
        carts = open_new_carts(
            eligible_customers,
            customer_filter(store[CART_INDEX_TABLE]),
            last_id_df,
            as_of or date.today(),
        )
        return {"shop_orders": Append(carts), "new_carts": Append(carts)}

    customer_ids = customers.select("customerid")
    return StoreStream(
        "new_carts",
        customer_ids,
        process_batch,
        prepare=with_cart_index,
        finish=id_tracker.noted,
    )


def settlements(
    requests: DataFrame, initial_snapshot: Snapshot, delay: timedelta | None = None
) -> StoreStream:
    """Settle checkouts of carts open in ``initial_snapshot`` against stored stock and balances.

    Requests are processed in event-time order within a batch, and across batches if they are
    buffered for a ``delay``. Payments are final, so a request that arrives after a newer one was
    paid gets only the remaining stock. These late requests are also recorded in ``late_checkouts``,
    since their outcome might have been different had they arrived in order.
    """
    id_tracker = _OrderIdTracker()

    def process_batch(batch_df: DataFrame, store: Snapshot):
        customer_filter = KeyFilter(batch_df, "customerid")
        cart_filter = build_cart_filter(
            store, customer_filter, INITIAL_CART_INDEX_TABLE
        )
        orders = materialize(cart_filter(store["shop_orders"]))
        # An already paid cart stays linked to its customer, but its lines are excluded so it is empty.
        carts = orders.withColumn("status", F.lit(None).cast("string"))
        unpaid_orders = orders.filter("status is null")
        lines = materialize(
            semi_join(cart_filter(store["orderdetail"]), unpaid_orders, "orderid")
        )
        inventory = materialize(filter_by_keys(store["inventory"], lines, "prod_id"))
        settlement = settle_orders(
            batch_df, customer_filter(store["customers"]), carts, lines, inventory
        )
        paid_order_counts = settlement.inventory.select("prod_id", "paid_orders")
        is_late = F.lit(False)
        if "payments" in store:
            is_late = _precedes_last_event(
                filter_since_oldest_event(store["payments"], batch_df)
            )
        return settlement.changes(orders, id_tracker.last(store)) | {
            "late_checkouts": Append(settlement.outcomes.filter(is_late)),
            "payments": Append(settlement.payments),
            "product_payments": build_additive_upsert(
                store, "product_payments", paid_order_counts, "prod_id", "paid_orders"
            ),
            "rejected_checkouts": Append(settlement.rejected),
        }

    checkouts = requests.filter(F.col("kind") == "checkout")
    return StoreStream(
        "settlements",
        checkouts.select(*EVENT_ORDER, "kind", "customerid", "pay_method"),
        process_batch,
        drop_redelivered=True,
        delay=delay,
        prepare=partial(
            with_cart_index, name=INITIAL_CART_INDEX_TABLE, of=initial_snapshot
        ),
        finish=id_tracker.noted,
    )


class _OrderIdTracker:
    """Saves the order ID high-water mark in the store so later batches skip older orders."""

    def last(self, store: Snapshot) -> int:
        high_water_mark = store.progress.get("last_orderid")
        self._last = last_orderid(
            *store.read("shop_orders", "orderdetail"), high_water_mark
        )
        return self._last

    def noted(self, staged: Snapshot) -> Snapshot:
        return replace(staged, progress={**staged.progress, "last_orderid": self._last})


def _precedes_last_event(events: DataFrame) -> Column:
    last_event = events.agg(F.max(turn()).alias("last")).selectExpr(
        "string(last.ts)", "last.event_id"
    )
    ts, event_id = map(F.lit, last_event.first())
    return turn() < F.struct(
        ts.cast("timestamp_ntz").alias("ts"), event_id.cast("bigint")
    )
