"""Streams that maintain order amounts, promotions and sales aggregates."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.functions.events import EVENT_ORDER, turn
from cinetill.operators.orders import (
    LINE_CHANGE_KINDS,
    apply_line_changes,
    validate_line_changes,
)
from cinetill.operators.promotions import apply_promotions, get_latest_promotions
from cinetill.operators.sales import aggregate_yearly_movie_sales
from cinetill.plans.joins import union_all
from cinetill.plans.lineage import materialize
from cinetill.plans.narrowing import KeyFilter, filter_by_keys
from cinetill.sources.cart_index import build_cart_filter, with_cart_index
from cinetill.sources.changes import Append, Update, Upsert
from cinetill.sources.origins import (
    is_copy_of_version,
    origin,
    get_table_version,
    with_provenance,
)
from cinetill.sources.store import Snapshot, TableFiles
from cinetill.streaming.runner import StoreStream
from cinetill.streaming.state import build_additive_upsert


def order_totals(changes: DataFrame) -> StoreStream:
    """Apply line changes to ``shop_orders``, and count them per order in ``order_totals``."""

    def process_batch(batch_df: DataFrame, store: Snapshot):
        validated_changes = validate_line_changes(
            batch_df, filter_by_keys(store["inventory"], batch_df, "prod_id")
        )
        orders = filter_by_keys(store["shop_orders"], batch_df, "orderid")
        totals = materialize(apply_line_changes(validated_changes, orders))
        return {
            "shop_orders": Update(
                totals.select("orderid", "netamount", "totalamount"), "orderid"
            ),
            "order_totals": build_additive_upsert(
                store, "order_totals", totals, "orderid", "applied", "rejected"
            ),
            "rejected_line_changes": Append(
                validated_changes.filter("reason is not null")
            ),
        }

    line_changes = changes.filter(F.col("kind").isin(*LINE_CHANGE_KINDS))
    return StoreStream(
        "order_totals", line_changes, process_batch, drop_redelivered=True
    )


def running_order_totals(changes: DataFrame, store: Snapshot) -> StoreStream:
    """Like ``order_totals``, but keep the sums in Spark's state store, using update mode.

    Batches read neither stored totals nor a ledger: each overwrites the amounts of the affected
    orders with their initial amounts plus the running sums. The trade-offs are that state grows
    with every event, every batch joins the full initial tables, and no other job may modify the
    orders in ``store`` meanwhile. Use this when batches touch a large share of the orders.
    """
    if "order_totals_seen" not in store:
        initial_files = {
            name: asdict(store.tables[name]) for name in ("shop_orders", "inventory")
        }
    elif is_copy_of_version(
        store, "order_totals", get_table_version(store, "shop_orders")
    ):
        initial_files = origin(store, "order_totals")["opening"]
    else:
        raise ValueError(
            f"Other jobs have changed the orders of {store.root}; use stored totals."
        )

    def process_batch(batch_df: DataFrame, _: Snapshot):
        totals, validated_changes = (
            batch_df.dropna(subset=name).select(f"{name}.*") for name in outputs
        )
        return {
            "shop_orders": Update(
                totals.select("orderid", "netamount", "totalamount"), "orderid"
            ),
            "order_totals": Upsert(totals, "orderid"),
            "rejected_line_changes": Append(
                validated_changes.filter("reason is not null")
            ),
            "order_totals_seen": Append(validated_changes.select(*EVENT_ORDER)),
        }

    def record_provenance(staged: Snapshot) -> Snapshot:
        return with_provenance(
            staged,
            "order_totals",
            get_table_version(staged, "shop_orders"),
            opening=initial_files,
        )

    initial_snapshot = replace(
        store,
        tables={name: TableFiles(**table) for name, table in initial_files.items()},
    )
    validated_changes = validate_line_changes(changes, initial_snapshot["inventory"])
    outputs = {
        "total": apply_line_changes(validated_changes, initial_snapshot["shop_orders"]),
        "change": validated_changes,
    }
    combined_df = union_all(
        (df.select(F.struct("*").alias(name)) for name, df in outputs.items()), True
    )
    return StoreStream(
        "running_order_totals",
        combined_df,
        process_batch,
        stateful=True,
        finish=record_provenance,
    )


def promotions(events: DataFrame) -> StoreStream:
    """Reprice carts whenever a customer's latest promotion changes; see ``promoted_carts``.

    The ``promotions`` table stores each customer's active promotion event. Late and duplicate
    events are not newer than that event, so they are ignored.
    """

    def process_batch(batch_df: DataFrame, store: Snapshot):
        customer_filter = KeyFilter(batch_df, "customerid")
        promos = get_latest_promotions(batch_df, customer_filter(store["customers"]))
        if "promotions" in store:
            active_promos = customer_filter(store["promotions"]).select(
                "customerid", turn().alias("in_force")
            )
            is_newer = F.col("in_force").isNull() | (turn() > F.col("in_force"))
            promos = (
                promos.join(active_promos, "customerid", "left")
                .filter(is_newer)
                .drop("in_force")
            )
        promos = materialize(promos)
        cart_filter = build_cart_filter(store, customer_filter)
        carts, lines = (
            materialize(cart_filter(df))
            for df in store.read("shop_orders", "orderdetail")
        )
        products = filter_by_keys(store["products"], lines, "prod_id")
        repricing = apply_promotions(promos, carts, lines, products)
        return repricing.changes() | {
            "promotions": Upsert(promos, "customerid"),
            "promoted_carts": Upsert(repricing.carts, "orderid"),
        }

    promos = events.filter("kind = 'promo'").select(
        *EVENT_ORDER, "kind", "customerid", "promo"
    )
    return StoreStream("promotions", promos, process_batch, prepare=with_cart_index)


def movie_sales(order_lines: DataFrame) -> StoreStream:
    """Aggregate incoming order lines into ``yearly_sales``, the units sold per year and movie."""

    def process_batch(batch_df: DataFrame, store: Snapshot):
        orders = filter_by_keys(store["shop_orders"], batch_df, "orderid")
        products = materialize(filter_by_keys(store["products"], batch_df, "prod_id"))
        movies = filter_by_keys(store["movies"], products, "movieid")
        sales = aggregate_yearly_movie_sales(orders, batch_df, products, movies)
        return {
            "yearly_sales": build_additive_upsert(
                store, "yearly_sales", sales, ["movieid", "year"], "sales"
            )
        }

    return StoreStream(
        "movie_sales",
        order_lines.select("orderid", "prod_id", "quantity"),
        process_batch,
    )
