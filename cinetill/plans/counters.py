"""Compute final counter values from increment and overwrite events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.functions.events import turn
from cinetill.plans.joins import lookup_join


def aggregate_counters(
    events: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each key's latest ``overwrite`` and the total ``increase`` after it.

    An event either has a non-null ``overwrite`` or adds its ``increase``. Only the latest overwrite
    matters, so two aggregations suffice and no key's events are ever sorted in a single task.
    ``extra_aggs`` are additional aggregates over all of a key's events.
    """
    latest_overwrites = (
        events.filter(F.col("overwrite").isNotNull())
        .groupBy(*keys)
        .agg(F.max(F.struct(turn().alias("turn"), "overwrite")).alias("last"))
    )
    not_overwritten = F.col("last").isNull() | (turn() > F.col("last.turn"))
    return (
        lookup_join(events, latest_overwrites, keys, "left")
        .groupBy(*keys)
        .agg(
            F.max("last.overwrite").alias("overwrite"),
            F.sum(F.when(not_overwritten, F.col("increase")).otherwise(0)).alias(
                "increase"
            ),
            *extra_aggs,
        )
    )
