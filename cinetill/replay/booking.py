"""Convert a period's steps into changes to the shop tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.functions.money import from_cents
from cinetill.operators.cart_edits import build_order_amount_update
from cinetill.operators.carts import build_empty_carts, last_orderid
from cinetill.operators.checkout import apply_sales_to_inventory
from cinetill.operators.orders import PAID
from cinetill.operators.promotions import discount_lines
from cinetill.operators.signups import register_customers
from cinetill.plans.joins import lookup_join, semi_join, anti_join
from cinetill.plans.lineage import materialize
from cinetill.plans.ordering import number_rows
from cinetill.replay.period import replay_period
from cinetill.replay.timeline import STEP_KEY
from cinetill.schemas import LINE_KEY, REPLAY_LOG
from cinetill.sources.changes import TOMBSTONE_COLUMN, Append, Change, Update, Upsert
from cinetill.sources.store import Tables


def build_period_changes(
    steps: DataFrame, account_events: DataFrame, tables: Tables
) -> dict[str, Change]:
    """Replay a period's steps and return the changes to the shop tables and the replay log."""
    signups = steps.filter("kind = 'signup'").drop("customerid", "amount")
    signup_events = semi_join(account_events, signups, "event_id")
    max_order_id = last_orderid(tables["shop_orders"], tables["orderdetail"])
    registration = register_customers(signup_events, tables["customers"], max_order_id)
    initial_balance = F.col("balance").alias("amount")
    accepted_signups = signups.join(
        registration.accounts.select("event_id", "customerid", initial_balance),
        "event_id",
    )
    customer_steps = steps.filter("kind != 'signup'").unionByName(accepted_signups)
    active_tables = _filter_to_active_carts(tables, customer_steps)
    result = replay_period(customer_steps, active_tables)

    rejected_signups = signups.join(registration.rejected, "event_id").selectExpr(
        "turn", "reason outcome"
    )
    outcomes = result.outcomes.unionByName(rejected_signups, allowMissingColumns=True)
    log = steps.select("turn", *STEP_KEY, "ts", "kind", "prod_id").join(
        outcomes, "turn"
    )

    timestamps = steps.select("turn", "ts")
    stock = apply_sales_to_inventory(
        lookup_join(result.sales, timestamps, "turn"), tables["inventory"]
    )
    customers = registration.changes()["customers"].applied_to(tables["customers"])
    return {
        **_build_cart_changes(result.records, timestamps, active_tables, max_order_id),
        "customers": _build_account_changes(result.records, customers),
        "inventory": Update(stock.drop("paid_orders"), "prod_id"),
        REPLAY_LOG: Append(log.drop("turn")),
    }


def _filter_to_active_carts(tables: Tables, steps: DataFrame) -> Tables:
    """Filter orders and lines to the open carts of customers in ``steps``, and materialize them."""
    carts = materialize(
        semi_join(tables["shop_orders"].filter("status is null"), steps, "customerid")
    )
    lines = materialize(semi_join(tables["orderdetail"], carts, "orderid"))
    unfiltered = {name: tables[name] for name in ("customers", "products", "inventory")}
    return unfiltered | {"shop_orders": carts, "orderdetail": lines}


def _build_account_changes(records: DataFrame, customers: DataFrame) -> Upsert:
    if "promo" not in customers.columns:
        customers = customers.withColumn("promo", F.lit(None).cast("smallint"))
    accounts = _select_records(
        records, "account", "customerid", "balance", "loyalty", "promo"
    )
    updated = customers.drop("balance", "loyalty").join(
        accounts.withColumnRenamed("promo", "new_promo"), "customerid"
    )
    promo = F.coalesce("new_promo", "promo").cast("smallint")
    return Upsert(
        updated.withColumn("promo", promo).select(customers.columns), "customerid"
    )


def _build_cart_changes(
    records: DataFrame, timestamps: DataFrame, tables: Tables, max_order_id: int
) -> dict[str, Change]:
    """Assign order ids to new carts in creation order, and build the order and line upserts."""
    orders = tables["shop_orders"]
    lines = tables["orderdetail"]
    new_carts = _select_records(records, "cart", "customerid", "turn", "opened").join(
        timestamps, "turn"
    )
    new_carts = number_rows(new_carts, ["turn"], "n").withColumn(
        "orderid", max_order_id + F.col("n")
    )
    new_ids = new_carts.select("opened", F.col("orderid").alias("new_id"))
    records = lookup_join(
        records.filter("record in ('payment', 'line', 'account')"),
        new_ids,
        "opened",
        "left",
    )
    records = materialize(
        records.withColumn("orderid", F.coalesce("orderid", "new_id"))
    )

    line_upsert = Upsert(
        materialize(_get_changed_lines(records, tables)),
        LINE_KEY,
        F.col(TOMBSTONE_COLUMN),
    )
    paid_orders = _select_records(records, "payment", "orderid").withColumn(
        "status", F.lit(PAID)
    )
    changed_ids = line_upsert.rows.select("orderid").union(
        paid_orders.select("orderid")
    )
    carts = semi_join(orders, changed_ids, "orderid").unionByName(
        build_empty_carts(new_carts, F.col("ts"))
    )
    carts = materialize(Update(paid_orders, "orderid").applied_to(carts))
    carts = build_order_amount_update(line_upsert, carts, lines).applied_to(carts)
    return {
        "orderdetail": line_upsert,
        "shop_orders": Upsert(materialize(carts), "orderid"),
    }


def _get_changed_lines(records: DataFrame, tables: Tables) -> DataFrame:
    """Return the lines written during replay, plus any other lines repriced by promotions."""
    # Paid carts keep the promotion in effect at checkout; open carts use the latest one.
    payments = _select_records(records, "payment", "orderid", "promo")
    open_carts = anti_join(
        tables["shop_orders"].filter(F.col("status").isNull()), payments, "orderid"
    )
    latest_promos = lookup_join(
        open_carts,
        _select_records(records, "account", "customerid", "promo"),
        "customerid",
    )
    order_promos = payments.union(latest_promos.select("orderid", "promo")).dropna()
    discounted = discount_lines(order_promos, tables["orderdetail"], tables["products"])
    written = _select_records(
        records, "line", *LINE_KEY, "quantity", "price"
    ).withColumns(
        {"price": from_cents(F.col("price")), TOMBSTONE_COLUMN: F.col("quantity") == 0}
    )
    return written.unionByName(
        anti_join(discounted, written, LINE_KEY), allowMissingColumns=True
    )


def _select_records(records: DataFrame, record_type: str, *columns: str) -> DataFrame:
    return records.filter(F.col("record") == record_type).select(*columns)
