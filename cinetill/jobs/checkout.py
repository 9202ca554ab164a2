"""Checkout and payment processing jobs."""

from pyspark.sql import DataFrame, SparkSession

from cinetill.functions.events import EVENT_ORDER
from cinetill.jobs import read_pending_events, sized_by_order_lines
from cinetill.operators import checkout
from cinetill.operators.carts import last_orderid
from cinetill.operators.orders import paid_orders
from cinetill.plans.lineage import materialize
from cinetill.sources.changes import Append, Update
from cinetill.sources.store import load_tables

CHECKOUT_TABLES = (
    "store_requests",
    "customers",
    "shop_orders",
    "orderdetail",
    "inventory",
)


@sized_by_order_lines
def authorize_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the customer can pay for each checkout request, and report remaining funds."""
    authorizations = checkout.authorize_checkouts(
        *load_tables(spark, data_dir).read(*CHECKOUT_TABLES)
    )
    return authorizations.select(
        "event_id", "orderid", "approved", "reason", "cost", "remaining"
    )


@sized_by_order_lines
def settle_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Settle pending checkouts and atomically publish orders, stock, alerts and balances."""
    snapshot = load_tables(spark, data_dir)
    _, customers, orders, order_lines, inventory = snapshot.read(*CHECKOUT_TABLES)
    requests = read_pending_events(snapshot, "store_requests", "settlements_seen")
    settlement = checkout.settle_orders(
        requests, customers, orders, order_lines, inventory
    )
    changes = settlement.changes(orders, last_orderid(orders, order_lines)) | {
        "rejected_checkouts": Append(settlement.rejected),
        "settlements_seen": Append(settlement.outcomes.select(*EVENT_ORDER)),
    }
    snapshot.branch(out_dir, "settle_orders").publish(changes)
    return settlement.outcomes.select(
        "event_id", "orderid", "outcome", "balance", "loyalty"
    )


def charge_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    legacy: bool = False
) -> DataFrame:
    """Charge all "Paid" orders to customer balances or points, and credit earned loyalty points.

    ``legacy`` debits twice to match legacy accounting.
    """
    snapshot = load_tables(spark, data_dir)
    orders_to_charge = paid_orders(snapshot["shop_orders"])
    charged_customers = materialize(
        checkout.charge_customers(
            orders_to_charge, snapshot["customers"], snapshot["store_requests"], legacy
        )
    )
    balance_update = Update(
        charged_customers.select("customerid", "balance", "loyalty"), "customerid"
    )
    snapshot.branch(out_dir, "charge_customers").publish({"customers": balance_update})
    return charged_customers
