"""Parallel first-come, first-served, all-or-nothing allocation of limited stock.

A rejected order consumes no stock, so each decision depends on earlier ones and a single running
total would reject too many. Instead, each sweep over the per-product queues computes lower and
upper bounds on the stock available to each claim, and resolves the orders whose outcome is certain:

* an order is fulfilled if it fits even when every earlier non-rejected order is fulfilled;
* an order is rejected if it does not fit after the orders that are certain to be fulfilled.

A sweep is two running sums, computed in blocks so that even a product in every cart is spread over
tasks. Sweeps repeat while they make enough progress, and a few usually resolve every order.

Sweeps stall only on chains of orders that each depend on the previous one. These orders form
conflict groups: sets of orders connected by oversubscribed products. The groups are independent, so
a bounded chunk of each is processed in its own task, and then sweeps resume. The result is the same
as processing all orders sequentially.
"""

from itertools import groupby
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cinetill.functions.events import EVENT_ORDER
from cinetill.plans.graphs import connected_components
from cinetill.plans.joins import lookup_join, union_all
from cinetill.plans.lineage import delete_materialized, materialize, temporary_results
from cinetill.plans.ordering import BlockWindow
from cinetill.plans.ranking import top_k

# Maximum number of claims processed sequentially per conflict group in one pass.
CHUNK_SIZE = 20_000

# Keep sweeping while each sweep leaves at most this fraction of the pending orders unresolved.
_PROGRESS_THRESHOLD = 0.85

_PRODUCT_WINDOW = BlockWindow(["prod_id"], EVENT_ORDER)
_SERVED = "not refused and doubts = 0"
_UNDECIDED = "not refused and doubts > 0"


def find_unfulfillable_orders(
    claims: DataFrame, piece_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return the ``orderid`` of each order that stock cannot cover when allocated in event order.

    ``claims`` has one row per ``orderid`` and ``prod_id``, with a positive ``quantity``, the
    product's non-null ``stock``, and the order's sort keys ``ts`` and ``event_id``.
    """
    claims = claims.select("orderid", *EVENT_ORDER, "prod_id", "quantity", "stock")
    rejected_dfs = []
    while claims is not None:
        rejected_orders, pending_claims = _one_pass(claims, piece_size)
        rejected_dfs.append(rejected_orders)
        delete_materialized(claims)
        claims = pending_claims
    return union_all(rejected_dfs)


def _one_pass(claims: DataFrame, piece_size: int) -> tuple[DataFrame, DataFrame | None]:
    """Materialize and return this pass's rejected orders and pending claims (None if none remain)."""
    with temporary_results(claims.sparkSession) as retain:
        queues, statuses, previous_count = (
            _PRODUCT_WINDOW.cut(_filter_oversubscribed_claims(claims)),
            None,
            inf,
        )
        while True:
            observation = Observation()
            new_statuses = _sweep(queues, statuses).observe(
                observation, F.expr(f"count_if({_UNDECIDED}) as n")
            )
            previous_statuses, statuses, pending_count = (
                statuses,
                retain(new_statuses),
                observation.get["n"],
            )
            delete_materialized(previous_statuses)
            if not pending_count:
                return statuses.filter("refused").select("orderid"), None
            if pending_count > _PROGRESS_THRESHOLD * previous_count:
                break
            previous_count = pending_count

        claims = queues.select(claims.columns)
        pending, served = (
            _filter_claims_by_orders(claims, statuses.filter(status))
            for status in (_UNDECIDED, _SERVED)
        )
        pending = materialize(_deduct_allocated_stock(pending, served))
        rejected_orders = statuses.filter("refused").selectExpr(
            "orderid", "false as served"
        )
        decisions = retain(_decide_pieces(pending, piece_size).union(rejected_orders))
        delete_materialized(statuses)
        unresolved = lookup_join(pending, decisions.dropna(), "orderid", "left_anti")
        remaining = None
        if not decisions.filter("served is null").isEmpty():
            remaining = retain(
                _deduct_allocated_stock(
                    unresolved,
                    _filter_claims_by_orders(pending, decisions.filter("served")),
                )
            )
        return decisions.filter("not served").select("orderid"), remaining


def _filter_oversubscribed_claims(claims: DataFrame) -> DataFrame:
    """Keep claims on products whose demand exceeds stock, adding the minimum quantity as ``least``."""
    products = claims.groupBy("prod_id").agg(
        F.expr("sum(quantity) > max(stock) as scarce"), F.min("quantity").alias("least")
    )
    return lookup_join(claims, products.filter("scarce").drop("scarce"), "prod_id")


def _sweep(queues: DataFrame, fates: DataFrame | None) -> DataFrame:
    """Compute each order's ``refused`` flag and ``doubts``, its number of claims that may not fit.

    If an order's only uncertain claim is for the product's minimum quantity (``least``), the claim
    counts as allocated: either it is, or so little remains that all later claims on it fail anyway.
    """
    is_rejected = F.lit(False)
    is_allocated = F.lit(False)
    if fates is not None:
        queues = lookup_join(queues, fates, "orderid")
        is_rejected = F.col("refused")
        is_allocated = F.expr(
            "doubts = 0 or (doubts = 1 and doubted = prod_id and quantity = least)"
        )
    demand = F.when(~is_rejected & F.expr("quantity <= stock"), F.col("quantity"))
    running_totals = _PRODUCT_WINDOW.preceding(
        queues, sums={"asked": demand, "taken": F.when(is_allocated, demand)}
    )
    return running_totals.groupBy("orderid").agg(
        F.bool_or(is_rejected | F.expr("taken + quantity > stock")).alias("refused"),
        F.expr("count_if(asked + quantity > stock) as doubts"),
        F.expr("max(if(asked + quantity > stock, prod_id, null)) as doubted"),
    )


def _filter_claims_by_orders(claims: DataFrame, orders: DataFrame) -> DataFrame:
    return lookup_join(claims, orders, "orderid", "left_semi")


def _deduct_allocated_stock(claims: DataFrame, served: DataFrame) -> DataFrame:
    """Subtract the quantities allocated to ``served`` claims from each claim's available stock."""
    allocated = served.groupBy("prod_id").agg(F.sum("quantity").alias("taken"))
    remaining_stock = F.col("stock") - F.coalesce("taken", F.lit(0))
    return (
        lookup_join(claims, allocated, "prod_id", "left")
        .withColumn("stock", remaining_stock)
        .drop("taken")
    )


def _with_conflict_groups(claims: DataFrame) -> DataFrame:
    """Add the conflict group id ``contest``: the lowest product id connected through orders."""
    min_products = claims.groupBy("orderid").agg(F.min("prod_id").alias("low"))
    edges = lookup_join(claims, min_products, "orderid").withColumnRenamed(
        "prod_id", "high"
    )
    components = connected_components(edges.filter("high > low")).toDF(
        "prod_id", "contest"
    )
    labelled_claims = lookup_join(claims, components, "prod_id", "left")
    return labelled_claims.withColumn("contest", F.coalesce("contest", "prod_id"))


def _decide_pieces(claims: DataFrame, piece_size: int) -> DataFrame:
    """Compute the ``served`` flag for the orders in the first chunk of each conflict group.

    The last order of a full chunk may have more claims, so it gets null and is deferred.
    """

    def allocate_chunk(chunk: pa.Table) -> pa.Table:
        rows = chunk.sort_by("place").to_pylist()
        stock = {claim["prod_id"]: claim["stock"] for claim in rows}
        served = {}
        for orderid, order_lines in groupby(rows, itemgetter("orderid")):
            new_stock = {
                line["prod_id"]: stock[line["prod_id"]] - line["quantity"]
                for line in order_lines
            }
            served[orderid] = min(new_stock.values()) >= 0
            if served[orderid]:
                stock |= new_stock
        if len(rows) == piece_size:
            served[rows[-1]["orderid"]] = None
        order_ids = pa.array(served.keys(), "int64")
        decisions = pa.array(served.values(), "bool")
        return pa.table({"orderid": order_ids, "served": decisions})

    chunks = top_k(
        _with_conflict_groups(claims), "contest", [*EVENT_ORDER, "prod_id"], piece_size
    )
    conflict_groups = chunks.drop(*EVENT_ORDER).groupBy("contest")
    return conflict_groups.applyInArrow(
        allocate_chunk, "orderid bigint, served boolean"
    )
