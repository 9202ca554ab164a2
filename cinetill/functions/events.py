"""Ordering and deduplication for all event feeds. Redelivered events are exact duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_ORDER = ("ts", "event_id")


def turn() -> Column:
    """Return the sort key that orders events within a feed, as a single struct."""
    return F.struct(*EVENT_ORDER)


def select_distinct_events(
    events: DataFrame, kinds: Sequence[str], *columns: str
) -> DataFrame:
    """Filter events by kind, select their timestamp, ID and ``columns``, and deduplicate."""
    return (
        events.filter(F.col("kind").isin(*kinds))
        .select(*EVENT_ORDER, *columns)
        .distinct()
    )


def latest_per_key(events: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Return the latest event per key. Partial aggregation reduces hot keys before the shuffle."""
    latest = F.max(F.struct(*EVENT_ORDER, *columns)).alias("event")
    return events.groupBy(*keys).agg(latest).select(*keys, "event.*")


def earliest_per_key(
    events: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return the earliest event per key."""
    earliest = F.min(F.struct(*EVENT_ORDER, *columns)).alias("event")
    return events.groupBy(*keys).agg(earliest).select(*keys, "event.*")
