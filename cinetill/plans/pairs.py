"""Exact co-occurrence counts that avoid a full self-join on very large groups.

Memberships are distinct, non-null ``(group, item)`` rows.

A group that fits in one tile costs a bounded amount of work per member. Larger groups use prefix
filtering: each item is excluded from its largest group. Of the groups that two items share, only
the largest can be excluded this way, so any pair sharing several groups is still a candidate, and
one lookup corrects its count. A group that is the largest for all of its members produces no
candidates. The remaining rows of other large groups are distributed across tasks in tiles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize

# Expected number of members on each side of one block of the self-join.
TILE_SIZE = 64


def find_repeated_pairs(
    memberships: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs ``a < b`` sharing at least two groups, with ``shared`` and ``first_group``."""
    large_groups = _filter_large_groups(memberships, tile_size)
    return _count_shared_groups(memberships, large_groups, tile_size).filter(
        "shared >= 2"
    )


def meetings(members: DataFrame, *details: str) -> DataFrame:
    """Self-join each group into member pairs ``x`` and ``y``, keyed by pairs of its ``tiles``."""
    tile = F.pmod(F.xxhash64("item"), "tiles")
    member = F.struct("item", *details)
    high_tiles = F.explode(F.sequence(tile, F.col("tiles") - 1))
    low_tiles = F.explode(F.sequence(F.lit(0), tile))
    left = members.select(
        "group", member.alias("x"), tile.alias("low"), high_tiles.alias("high")
    )
    right = members.select(
        "group", member.alias("y"), low_tiles.alias("low"), tile.alias("high")
    )
    return left.join(right, ["group", "low", "high"]).filter(
        "low < high or x.item < y.item"
    )


def _filter_large_groups(memberships: DataFrame, tile_size: int) -> DataFrame:
    """Return the memberships of groups larger than one tile, with the group ``size``."""
    sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    return materialize(
        lookup_join(memberships, sizes.filter(F.col("size") > tile_size), "group")
    )


def _count_shared_groups(
    memberships: DataFrame, large_groups: DataFrame, tile_size: int
) -> DataFrame:
    """Count all shared groups for each item pair that passes the prefix filter."""
    largest = large_groups.groupBy("item").agg(
        F.max(F.struct("size", "group")).alias("largest")
    )

    def apply_prefix_filter(df: DataFrame) -> DataFrame:
        is_largest_group = F.col("group").eqNullSafe(F.col("largest.group"))
        return lookup_join(df, largest, "item", "left").filter(~is_largest_group)

    tile_counts = (
        apply_prefix_filter(large_groups)
        .groupBy("group")
        .agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
    )
    members = lookup_join(
        apply_prefix_filter(memberships), tile_counts, "group", "left"
    ).fillna({"tiles": 1})

    # Only the smaller of the two excluded groups can also contain the other item.
    x, y = F.col("x"), F.col("y")
    x_smaller = x["largest"] <= y["largest"]
    excluded_group = F.when(x_smaller, x["largest"]["group"]).when(
        ~x_smaller, y["largest"]["group"]
    )
    candidates = (
        meetings(members, "largest")
        .groupBy(
            F.least(x["item"], y["item"]).alias("a"),
            F.greatest(x["item"], y["item"]).alias("b"),
        )
        .agg(
            F.count("*").alias("met"),
            F.min("group").alias("first_met"),
            F.min(excluded_group).alias("left_out"),
            F.min(F.when(x_smaller, y["item"]).otherwise(x["item"])).alias("item"),
        )
    )
    membership_lookup = large_groups.select(
        "group", "item", F.col("group").alias("left_out")
    )
    return lookup_join(
        candidates, membership_lookup, ["left_out", "item"], "left"
    ).select(
        "a",
        "b",
        (F.col("met") + F.col("group").isNotNull().cast("int")).alias("shared"),
        F.least("first_met", "group").alias("first_group"),
    )
