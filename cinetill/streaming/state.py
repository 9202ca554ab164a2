"""Persist aggregates and event history across micro-batches in state tables.

State tables are filtered to a batch's keys with ``filter_by_keys`` before any outer join. Spark then
reads only the row groups that may contain those keys and never shuffles a whole table for a batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.plans.counters import aggregate_counters
from cinetill.plans.joins import Keys, to_key_list, semi_join, anti_join
from cinetill.plans.lineage import materialize
from cinetill.plans.narrowing import filter_by_keys
from cinetill.sources.changes import Upsert
from cinetill.sources.store import Snapshot


def drop_processed_events(events: DataFrame, processed_events: DataFrame) -> DataFrame:
    """Drop events already recorded in ``processed_events``, a table of ``(ts, event_id)``.

    A duplicate has the same timestamp as its original, so the table's older files can be pruned.
    This limits the scan as a watermark would, without ever expiring an id.
    """
    return anti_join(
        events,
        semi_join(
            filter_since_oldest_event(processed_events, events), events, "event_id"
        ),
        "event_id",
    )


def filter_since_oldest_event(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Return the stored rows whose ``ts`` is at or after the earliest event timestamp."""
    min_ts = events.agg(F.min("ts").cast("string")).first()[0]
    return stored.filter(F.col("ts") >= F.lit(min_ts).cast("timestamp_ntz"))


def buffer_until_watermark(
    store: Snapshot, buffer_table: str, events: DataFrame, delay: timedelta | None
) -> tuple[DataFrame, Upsert]:
    """Return the new and buffered events that are ready to process, and an upsert for the buffer.

    An event is ready once it is more than ``delay`` older than the batch's latest event; without a
    delay, all are. Unlike a Spark watermark, this emits late events immediately and drops nothing.
    """
    is_ready = F.lit(True)
    if delay:
        max_ts = F.lit(events.agg(F.max("ts").cast("string")).first()[0]).cast(
            "timestamp_ntz"
        )
        is_ready = F.col("ts") < max_ts - F.lit(delay)
    released = (
        materialize(store[buffer_table].filter(is_ready))
        if buffer_table in store
        else events.limit(0)
    )
    ready_events = materialize(events.filter(is_ready).unionByName(released).distinct())
    return ready_events, Upsert(
        events.filter(~is_ready).unionByName(released), "event_id", remove_when=is_ready
    )


def build_additive_upsert(
    store: Snapshot, name: str, updates: DataFrame, key: Keys, *counter_cols: str
) -> Upsert:
    """Build an upsert that adds ``counter_cols`` to the stored values. Expects one row per key."""
    if name not in store:
        return Upsert(updates, key)
    updates = materialize(updates)
    stored = filter_by_keys(store[name], updates, key).select(
        *to_key_list(key), F.struct(*counter_cols).alias("_stored")
    )
    sums = {
        c: F.col(c) + F.coalesce(F.col("_stored")[c], F.lit(0)) for c in counter_cols
    }
    return Upsert(
        updates.join(stored, to_key_list(key), "left")
        .withColumns(sums)
        .drop("_stored"),
        key,
    )


def compute_counter_changes(
    store: Snapshot, journal_table: str, events: DataFrame, key: Keys
) -> DataFrame:
    """Compute each counter's change from new events: a new value (``to``) or an increment (``by``).

    Events use the ``aggregate_counters`` input format and may arrive late. The journal is only read
    from the earliest new event onward: an overwrite in that range determines the value, and any
    earlier one is already reflected in the stored value.
    """
    combined_events = events.withColumn("is_new", F.lit(True))
    is_new = F.col("is_new")
    if journal_table in store:
        recent_events = filter_by_keys(
            filter_since_oldest_event(store[journal_table], events), events, key
        )
        combined_events = combined_events.unionByName(
            recent_events.withColumn("is_new", F.lit(False))
        )
    increment = F.sum(F.when(is_new, F.col("increase"))).alias("by")
    aggregated = aggregate_counters(combined_events, to_key_list(key), increment)
    return aggregated.withColumn("to", F.col("overwrite") + F.col("increase"))
