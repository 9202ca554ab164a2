"""Rebuild the shop's state by replaying its event feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetill.operators.carts import select_open_carts
from cinetill.plans.joins import anti_join
from cinetill.plans.lineage import temporary_results
from cinetill.replay.booking import build_period_changes
from cinetill.replay.timeline import STEP_KEY, iter_periods, build_storefront_steps
from cinetill.schemas import REPLAY_LOG
from cinetill.sources.store import Snapshot, load_tables
from cinetill.streaming.accounts import LEDGER, STANDINGS


def replay_storefront(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    until: datetime | None = None,
    days_per_period: int = 31,
) -> DataFrame:
    """Replay sign-ups, top-ups, promotions, cart edits, logins and checkouts in event-time order.

    Each event is applied as its corresponding batch job would apply it at that time. After every
    period, customers, orders, lines and inventory are published together with ``replay_log``, which
    records each event's outcome. Rerunning with the same ``out_dir`` skips logged events, resuming
    after an interruption or a previous ``until`` cutoff. Returns a summary of every account.
    """
    snapshot = load_tables(spark, data_dir)
    state = snapshot.resume(out_dir, LEDGER, STANDINGS)
    steps = build_storefront_steps(
        *snapshot.read("store_requests", "account_events", "inventory")
    )
    if until is not None:
        steps = steps.filter(
            F.col("ts") < F.lit(until.isoformat()).cast("timestamp_ntz")
        )
    if REPLAY_LOG in state:
        steps = anti_join(steps, state[REPLAY_LOG], STEP_KEY)
    if LEDGER in state:
        processed_events = state[LEDGER].selectExpr(
            "'account_events' as feed", "event_id"
        )
        steps = anti_join(steps, processed_events, processed_events.columns)
    with temporary_results(spark):
        for period in iter_periods(steps, days_per_period):
            with temporary_results(spark):
                state = state.publish(
                    build_period_changes(period, snapshot["account_events"], state)
                )
    return _accounts(state)


def _accounts(state: Snapshot) -> DataFrame:
    outcome = F.col("outcome")
    count_exprs = {
        "events": F.count("*"),
        "paid_orders": F.count_if(outcome == "paid"),
        "refused": F.count_if(~outcome.isin("applied", "paid", "ignored")),
    }
    agg_exprs = (expr.alias(name) for name, expr in count_exprs.items())
    activity = state[REPLAY_LOG].groupBy("customerid").agg(*agg_exprs)
    carts = select_open_carts(state["shop_orders"], "totalamount")
    return (
        state["customers"]
        .select("customerid", "balance", "loyalty", "promo")
        .join(
            carts.toDF("customerid", "cart_orderid", "cart_total"), "customerid", "left"
        )
        .join(activity, "customerid", "left")
        .fillna(dict.fromkeys(count_exprs, 0))
    )
