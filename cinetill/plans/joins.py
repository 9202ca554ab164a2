"""Joins that keep tasks balanced when join keys are skewed.

None of them forces a broadcast: Spark broadcasts a side only if its estimated size is small.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.plans.lineage import materialize
from cinetill.session import force_skew_join_optimization

Keys = str | Sequence[str]


def to_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join a fact table that may have hot keys to a lookup table with one or a few rows per key.

    Adaptive execution splits a hot key over many tasks, but only if both sides come directly from
    a shuffle, which a side that was just grouped or joined by the key does not. Rewriting its key
    as ``greatest(key, key)`` hides that partitioning, so the split is always possible.
    """
    force_skew_join_optimization(fact_df.sparkSession)
    keys = to_key_list(on)
    return fact_df.join(
        lookup_df.withColumns({key: F.greatest(key, key) for key in keys}), keys, how
    )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast; hot keys are still split.

    Before the first shuffle Spark estimates a side's size from its files, so it greatly
    underestimates rows that were exploded or collected into lists from a highly compressed table.
    """
    return df.hint("merge")


def semi_join(df: DataFrame, other_df: DataFrame, on: Keys) -> DataFrame:
    """Keep the rows whose key occurs in ``other_df``; both sides may have duplicate keys."""
    distinct_keys = other_df.select(to_key_list(on)).distinct()
    return lookup_join(df, distinct_keys, on, "left_semi").select(df.columns)


def anti_join(df: DataFrame, other_df: DataFrame, on: Keys) -> DataFrame:
    """Keep the rows whose key is null or does not occur in ``other_df``."""
    distinct_keys = other_df.select(to_key_list(on)).distinct()
    return lookup_join(df, distinct_keys, on, "left_anti").select(df.columns)


def salted_join(
    salted_df: DataFrame,
    replicated_df: DataFrame,
    on: Keys,
    rows_per_salt: int = 100_000,
) -> DataFrame:
    """Run a many-to-many inner join, salting each key according to its output row count.

    Adaptive execution detects skew by input size, so it misses keys where only the output is large.
    For the same reason neither side is broadcast, which would leave the work to the other's tasks.
    Both sides are read twice.
    """
    keys = to_key_list(on)
    num_salts = F.coalesce("_salts", F.lit(1))
    left_counts = salted_df.groupBy(keys).agg(F.count("*").alias("_left"))
    key_counts = left_counts.join(
        replicated_df.groupBy(keys).agg(F.count("*").alias("_right")), keys
    )
    required_salts = F.least(
        "_left", F.ceil(F.col("_left") / rows_per_salt * F.col("_right"))
    )
    hot_keys = materialize(
        key_counts.select(*keys, required_salts.alias("_salts")).filter("_salts > 1")
    )
    row_salt = F.pmod(F.xxhash64(*salted_df.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = lookup_join(salted_df, hot_keys, keys, "left").select(
        *salted_df.columns, row_salt.alias("_salt")
    )
    replicated_df = lookup_join(replicated_df, hot_keys, keys, "left").select(
        *replicated_df.columns, all_salts.alias("_salt")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"]).drop("_salt")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name; with ``fill_missing``, missing columns are set to null."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)
