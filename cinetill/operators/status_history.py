"""Order status history as validity intervals (SCD Type 2), and point-in-time status counts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.functions.events import EVENT_ORDER, select_distinct_events
from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize
from cinetill.plans.ordering import BlockWindow

_INTERVAL_KEY = ["orderid", "spell_no"]


def build_status_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each order's status intervals, starting with its stored status.

    Intervals run from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null means unbounded.
    A change that repeats the current status starts no interval. Null (a cart) counts as a status.

    An ignored change still matches the current status, so comparing each change with the previous
    one is sufficient, and an order with very many changes can span several tasks.
    """
    status_events = select_distinct_events(changes, ["status"], "orderid", "new_status")
    window = BlockWindow(["orderid"], EVENT_ORDER)
    blocks = window.cut(
        lookup_join(status_events, orders.select("orderid", "status"), "orderid")
    )
    blocks = window.preceding(
        blocks, maxima={"last": F.struct(*EVENT_ORDER, "new_status")}
    )
    transitions = blocks.filter(
        "not new_status <=> if(last is null, status, last.new_status)"
    )
    later_intervals = materialize(
        window.preceding(transitions, sums={"earlier": F.lit(1)}).selectExpr(
            "orderid",
            "earlier + 2 as spell_no",
            "new_status as status",
            "ts as valid_from",
        )
    )
    intervals = orders.selectExpr("orderid", "1L as spell_no", "status").unionByName(
        later_intervals, True
    )
    end_times = later_intervals.selectExpr(
        "orderid", "spell_no - 1 as spell_no", "valid_from as valid_to"
    )
    duration_seconds = F.expr("cast(valid_to - valid_from as bigint)")
    return intervals.join(end_times, _INTERVAL_KEY, "left").withColumn(
        "seconds", duration_seconds
    )


def count_statuses_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Count orders by status as of the given timestamp."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of_ts)
    not_ended = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
    return (
        history.filter(has_started & not_ended)
        .groupBy("status")
        .agg(F.count("*").alias("order_count"))
    )
