"""Replay one period, rerunning each buyer's state machine until stock levels converge."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cinetill.functions.money import to_cents
from cinetill.operators.cart_edits import offers
from cinetill.operators.checkout import uses_points
from cinetill.operators.inventory import sum_ordered_quantities
from cinetill.operators.pricing import select_list_prices
from cinetill.operators.promotions import discounted_price
from cinetill.plans.joins import lookup_join, semi_join, union_all
from cinetill.plans.lineage import materialize, supersede
from cinetill.plans.ordering import BlockWindow, find_hot_keys
from cinetill.plans.sizing import ROWS_PER_TASK
from cinetill.replay import edits, funds, stock, till
from cinetill.replay.browsing import replay_non_buyers
from cinetill.sources.store import Tables

# Pickle the state machine module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(till)

# Identifies a cart item. Each edited product is one item; unedited lines share a single item.
_ITEM_KEY = ("customerid", "orderid", "prod_id")
_STEP_COLUMNS = (
    "customerid",
    "turn",
    "kind",
    "prod_id",
    "quantity",
    "amount",
    "promo",
    "pay_method",
)

# Each pass materializes only its own records. Passes are merged once their count exceeds this.
_MOST_PASSES_APART = 16


@dataclass(frozen=True)
class ReplayedPeriod:
    """The state machine's output ``records``, and the ``outcomes`` and ``sales`` per ``turn``."""

    records: DataFrame
    outcomes: DataFrame
    sales: DataFrame


def replay_period(steps: DataFrame, tables: Tables) -> ReplayedPeriod:
    """Replay steps against the shop's tables. Every step needs a ``customerid`` and a ``turn``.

    Only buyers (``buys``), who have at least one checkout request, go through the state machine.
    """
    hot_customer_ids = find_hot_keys(steps, "customerid")
    buyers = (
        steps.where("kind = 'checkout'")
        .selectExpr("customerid", "true as buys")
        .distinct()
    )
    steps, compacted_steps = funds.compact_account_steps(
        steps.select(*_STEP_COLUMNS), hot_customer_ids
    )
    steps = lookup_join(
        steps, offers(tables["products"], tables["inventory"]), "prod_id", "left"
    )
    steps = lookup_join(steps, buyers, "customerid", "left").fillna({"buys": False})
    steps = materialize(edits.with_segment_start(steps, hot_customer_ids))
    active_customers = materialize(_summarize_customer_steps(steps))
    carts = materialize(
        _select_reachable_carts(tables["shop_orders"], active_customers)
    )
    edited_products = materialize(_summarize_edited_products(steps))
    claims = materialize(_build_stock_claims(carts, edited_products, tables))
    initial_entries = _build_initial_entries(
        *(
            df.where("buys")
            for df in (active_customers, carts, edited_products, claims)
        ),
        tables,
    )
    entries = materialize(
        union_all(
            [*initial_entries, _build_step_entries(steps.where("buys"))],
            fill_missing=True,
        )
    )
    cart_edits = edits.select_edits_with_runs(steps)

    contested_products = materialize(stock.find_contested_products(claims))
    checkouts = active_customers.where("buys").select("customerid", "checkouts")
    contested_claims = lookup_join(
        semi_join(claims, contested_products, "prod_id"),
        checkouts,
        "customerid",
        "left",
    )
    records, stock_updates = _replay_until_converged(
        entries,
        cart_edits.where("buys"),
        materialize(contested_claims),
        contested_products,
        hot_customer_ids,
    )
    sales = stock.extract_sales(records, claims.where("buys"))

    cart_edits = materialize(
        edits.with_stock_updates(cart_edits, stock_updates, hot_customer_ids)
    )
    outcomes = edits.edit_outcomes(cart_edits.where("buys"), records, hot_customer_ids)
    non_buyer_inputs = (df.where("not buys") for df in (steps, cart_edits, carts))
    records = union_all(
        [records, replay_non_buyers(*non_buyer_inputs, tables, hot_customer_ids)],
        fill_missing=True,
    )
    outcomes = outcomes.union(records.where("record = 'step'").select(outcomes.columns))
    return ReplayedPeriod(
        records, funds.with_compacted_outcomes(outcomes, compacted_steps), sales
    )


def _replay_until_converged(
    entries: DataFrame,
    cart_edits: DataFrame,
    claims: DataFrame,
    contested_products: DataFrame,
    crowded: Sequence[int],
) -> tuple[DataFrame, DataFrame]:
    """Replay buyers to a fixed point. Return their records and the stock updates of all customers.

    After the first pass, only the ``claims`` on ``contested_products`` and their sales are
    recomputed, and only customers whose stock updates changed are replayed. The final pass uses
    actual sales only, with no stockout estimates.
    """
    hot_product_ids = [
        row.prod_id
        for row in contested_products.where(f"sales > {ROWS_PER_TASK}").collect()
    ]
    buyer_claims = claims.where("buys")
    first_pass = materialize(
        _run_tills(entries, edits.aggregate_runs(cart_edits, crowded))
    )
    sales = materialize(
        stock.extract_contested_sales(first_pass, buyer_claims, contested_products)
    )
    passes, update_diff, stock_updates, estimator = (
        [first_pass],
        None,
        None,
        stock.StockoutEstimator(contested_products),
    )
    while True:
        estimated_stockouts = estimator.guess(sales)
        levels = stock.with_stockouts(
            stock.compute_stock_levels(sales, hot_product_ids), estimated_stockouts
        )
        update_diff = supersede(
            _diff_stock_updates(
                stock.build_stock_updates(levels, buyer_claims), stock_updates
            ),
            update_diff,
        )
        stock_updates = update_diff.where("holds").drop("holds", "was_believed")
        # Materialize so Spark knows up front when this is small and can skip shuffling other inputs.
        stale_customers = materialize(
            update_diff.where("holds != was_believed").select("customerid").distinct()
        )
        if stale_customers.isEmpty():
            if not estimated_stockouts:
                break
            estimator.give_up()
            continue
        rerun_entries, rerun_updates, rerun_edits, rerun_claims = (
            lookup_join(df, stale_customers, "customerid", "left_semi")
            for df in (entries, stock_updates, cart_edits, buyer_claims)
        )
        runs = edits.aggregate_runs(
            edits.with_stock_updates(rerun_edits, rerun_updates, crowded), crowded
        )
        passes.append(materialize(_run_tills(rerun_entries, rerun_updates, runs)))
        rerun_sales = stock.extract_contested_sales(
            passes[-1], rerun_claims, contested_products
        )
        unchanged_sales = lookup_join(sales, stale_customers, "customerid", "left_anti")
        sales = supersede(
            unchanged_sales.unionByName(rerun_sales), sales, stale_customers
        )
        if len(passes) > _MOST_PASSES_APART:
            passes = [first_pass, _merge_latest_records(passes[1:])]
    non_buyer_updates = stock.build_stock_updates(levels, claims.where("not buys"))
    return _merge_latest_records(passes), stock_updates.unionByName(non_buyer_updates)


def _merge_latest_records(passes: Sequence[DataFrame]) -> DataFrame:
    """Merge materialized passes, keeping each customer's records from their latest pass."""
    if len(passes) == 1:
        return passes[0]
    all_records = union_all(
        records.withColumn("number", F.lit(n)) for n, records in enumerate(passes)
    )
    last_rerun = (
        all_records.where("number > 0")
        .groupBy("customerid")
        .agg(F.max("number").alias("last"))
    )
    latest_records = lookup_join(all_records, last_rerun, "customerid", "left").where(
        "number = coalesce(last, 0)"
    )
    return supersede(latest_records.select(passes[0].columns), *passes)


def _summarize_customer_steps(steps: DataFrame) -> DataFrame:
    """Aggregate each customer's distinct ``promos`` and a summary of their ``checkouts``."""
    kind = F.col("kind")
    return steps.groupBy("customerid", "buys").agg(
        F.collect_set(F.when(kind == "promo", F.col("promo"))).alias("promos"),
        stock.looks(F.when(kind == "checkout", F.col("turn"))).alias("checkouts"),
    )


def _diff_stock_updates(
    current_updates: DataFrame, previous_updates: DataFrame | None
) -> DataFrame:
    """Flag whether each update is in the current (``holds``) and previous (``was_believed``) set."""
    combined = current_updates.withColumn("is_new", F.lit(True))
    if previous_updates is not None:
        combined = combined.unionByName(
            previous_updates.withColumn("is_new", F.lit(False))
        )
    return combined.groupBy(current_updates.columns).agg(
        F.bool_or("is_new").alias("holds"),
        F.bool_or(~F.col("is_new")).alias("was_believed"),
    )


def _select_reachable_carts(
    orders: DataFrame, active_customers: DataFrame
) -> DataFrame:
    """Select the open carts that become active if all of a customer's checkouts succeed."""
    orders = orders.where(F.col("status").isNull())
    window = BlockWindow(
        ["customerid"], ["orderid"], find_hot_keys(orders, "customerid")
    )
    ranked_carts = window.running_total(
        lookup_join(orders, active_customers, "customerid"), F.lit(1), "position"
    )
    return ranked_carts.where("position <= checkouts.looks + 1")


def _summarize_edited_products(steps: DataFrame) -> DataFrame:
    """Find the products each customer edits, with upper bounds on the resulting quantity.

    ``asked`` is the bound for any single cart, and ``asked_in_all`` is the bound across all carts.
    """
    fulfillable_quantity = F.when(
        F.expr("stock is null or quantity <= stock"), F.col("quantity")
    )
    units = F.greatest(fulfillable_quantity, F.lit(0))
    add_count = F.count_if(F.col("kind") == "add")
    cart_edits = steps.where("listed and kind in ('add', 'set', 'login')")
    return cart_edits.groupBy("customerid", "prod_id", "buys").agg(
        (F.max(units) + add_count).alias("asked"),
        (F.sum(units) + add_count).alias("asked_in_all"),
        stock.looks(F.col("turn")).alias("edits"),
    )


def _build_stock_claims(
    carts: DataFrame, edited_products: DataFrame, tables: Tables
) -> DataFrame:
    """Compute the maximum ``quantity`` a customer may request of each product in the inventory.

    An unedited line's claim is exact and references its cart; an edited product has no ``orderid``.
    Across all checkouts, a claim consumes at most ``in_all`` units in at most ``sales`` purchases.
    """
    saved_lines = sum_ordered_quantities(
        carts, tables["orderdetail"], "customerid", "buys"
    )
    edited_keys = edited_products.select(
        *edits.CUSTOMER_LINE_KEY, F.lit(True).alias("is_edited")
    )
    saved_lines = lookup_join(
        saved_lines, edited_keys, edits.CUSTOMER_LINE_KEY, "left"
    ).where("buys or is_edited")
    units = F.coalesce("quantity", F.lit(0))
    max_requested = F.coalesce(F.max("asked"), F.lit(0))
    demand = (
        saved_lines.withColumn(
            "orderid", F.when(F.col("is_edited").isNull(), F.col("orderid"))
        )
        .unionByName(edited_products, allowMissingColumns=True)
        .groupBy(*_ITEM_KEY, "buys")
        .agg(
            (F.max(units) + max_requested).alias("quantity"),
            F.sum(F.coalesce("asked_in_all", units)).alias("in_all"),
            F.sum(F.coalesce("edits.looks", F.lit(1))).alias("sales"),
            F.struct(
                *(
                    F.max(f"edits.{name}").alias(name)
                    for name in stock.STOCK_CHECK_AGGREGATES
                )
            ).alias("edits"),
        )
    )
    return lookup_join(
        demand, tables["inventory"].select("prod_id", "stock"), "prod_id"
    )


def _build_initial_entries(
    active_customers: DataFrame,
    carts: DataFrame,
    edited_products: DataFrame,
    claims: DataFrame,
    tables: Tables,
) -> list[DataFrame]:
    """Build the turn 0 entries for the initial state of accounts, carts, saved lines and stock."""
    accounts = active_customers.join(tables["customers"], "customerid", "left").select(
        "customerid", F.col("balance").alias("amount"), "loyalty"
    )
    cart_headers = carts.select(
        "customerid",
        "orderid",
        to_cents(F.col("tax")).alias("tax"),
        to_cents(F.col("totalamount")).alias("amount"),
    )
    # A cart's unedited lines count as one unit of one item, in stock only if all of them are.
    is_unedited = F.col("orderid").isNotNull()
    in_stock = F.expr("stock is null or quantity <= stock").cast("int")
    initial_stock = (
        claims.withColumn("prod_id", F.when(~is_unedited, F.col("prod_id")))
        .groupBy(*_ITEM_KEY)
        .agg(
            F.min(F.when(is_unedited, in_stock).otherwise(F.col("stock"))).alias(
                "quantity"
            )
        )
    )
    entries_by_kind = {
        "account": accounts,
        "cart": cart_headers,
        "saved": _aggregate_saved_items(carts, edited_products, tables),
        "stock": initial_stock,
    }
    return [
        df.withColumns({"kind": F.lit(kind), "turn": F.lit(0)})
        for kind, df in entries_by_kind.items()
    ]


def _aggregate_saved_items(
    carts: DataFrame, edited_products: DataFrame, tables: Tables
) -> DataFrame:
    """Sum saved lines per item, at the stored price and under each of the customer's promotions.

    This bounds the lines the state machine sees by its number of edit runs, regardless of cart size.
    """
    lines = lookup_join(
        tables["orderdetail"],
        carts.select("orderid", "customerid", "promos"),
        "orderid",
    )
    lines = lookup_join(
        lines, select_list_prices(tables["products"]), "prod_id", "left"
    )
    promo = F.col("promo")
    use_stored_price = F.col("promo").isNull()
    price = F.when(use_stored_price, F.col("price")).otherwise(discounted_price())
    promo_price_entry = F.when(
        ~use_stored_price & F.col("cents").isNotNull(), F.struct(promo, "cents")
    )
    quantity = F.when(F.col("prod_id").isNull(), 1).otherwise(F.max("quantity"))
    return (
        lookup_join(
            lines,
            edited_products.select(*edits.CUSTOMER_LINE_KEY, "asked"),
            edits.CUSTOMER_LINE_KEY,
            "left",
        )
        .withColumn("prod_id", F.when(F.col("asked").isNotNull(), F.col("prod_id")))
        .withColumn("promo", F.explode(F.array_append("promos", F.lit(None))))
        .groupBy(*_ITEM_KEY, "promo")
        .agg(
            to_cents(F.sum(price)).alias("cents"),
            F.sum(F.greatest("quantity", F.lit(0))).alias("quantity"),
        )
        .groupBy(*_ITEM_KEY)
        .agg(
            quantity.alias("quantity"),
            F.max(F.when(use_stored_price, F.col("cents"))).alias("amount"),
            F.map_from_entries(F.collect_list(promo_price_entry)).alias("discounted"),
        )
    )


def _build_step_entries(steps: DataFrame) -> DataFrame:
    return steps.where(~F.col("kind").isin(*edits.EDIT_KINDS)).select(
        "customerid",
        "turn",
        "kind",
        "promo",
        "amount",
        uses_points().alias("use_points"),
    )


def _run_tills(*parts: DataFrame) -> DataFrame:
    entries = union_all(parts, fill_missing=True)
    # Within a turn, sort a cart before its lines, and a stock update after the sale that caused it.
    sort_keys = [
        "customerid",
        "turn",
        F.col("kind") == "stock",
        "orderid",
        F.col("kind") == "saved",
    ]
    partitioned_entries = entries.select(*till.ReplayEntry._fields).repartition(
        "customerid"
    )
    sorted_entries = partitioned_entries.sortWithinPartitions(sort_keys)
    return sorted_entries.mapInArrow(
        till.run_tills, from_arrow_schema(till.RECORD_SCHEMA)
    )
