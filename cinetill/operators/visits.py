"""Split sessions into visits based on inactivity gaps between requests."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.functions.events import EVENT_ORDER, turn
from cinetill.plans.ordering import BlockWindow


def sessionize_visits(
    requests: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Split each session into numbered visits and compute funnel metrics for each visit.

    A gap longer than ``max_gap`` between requests starts a new visit. ``search_to_checkout`` flags
    visits with a search, an add and a checkout in that order; ``abandoned`` flags those with an add
    and no later checkout. ``customerid`` is the latest non-null value. Running aggregates are
    computed in blocks, so a very long session, such as a crawler's, is spread over many tasks.
    """
    window = BlockWindow(["session_id"], EVENT_ORDER)
    events = requests.select(
        "session_id", *EVENT_ORDER, "kind", "customerid"
    ).distinct()
    events = window.preceding(
        window.cut(events),
        maxima={
            "previous": F.col("ts"),
            "last_search": _event_order_for_kind("search"),
        },
    )
    is_same_visit = (F.col("ts") <= F.col("previous") + max_gap).eqNullSafe(True)
    new_visit_flag = (~is_same_visit).cast("bigint")
    events = window.preceding(
        events,
        sums={"earlier_visits": new_visit_flag},
        maxima={"last_start": F.when(~is_same_visit, turn())},
    )

    has_prior_search = is_same_visit & (F.col("last_search") >= F.col("last_start"))
    last_add = F.max(_event_order_for_kind("add"))
    last_checkout = F.max(_event_order_for_kind("checkout"))
    is_converted = (
        F.min(F.when(has_prior_search, _event_order_for_kind("add"))) < last_checkout
    )
    signed_in_event_order = F.when(F.col("customerid").isNotNull(), turn())
    return events.groupBy(
        "session_id", (F.col("earlier_visits") + new_visit_flag).alias("visit_no")
    ).agg(
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        F.count("*").alias("requests"),
        F.max_by("customerid", signed_in_event_order).alias("customerid"),
        is_converted.eqNullSafe(True).alias("search_to_checkout"),
        F.coalesce(last_add > last_checkout, last_add.isNotNull()).alias("abandoned"),
    )


def _event_order_for_kind(kind: str) -> Column:
    return F.when(F.col("kind") == kind, turn())
