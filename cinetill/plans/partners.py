"""Nearest neighbours by shared group count, without self-joining large groups.

Members of small groups are paired directly. Items that belong to exactly the same larger groups
are merged into an equivalence class, of which only the lowest few ids can reach the top k.
Replacing items with classes shrinks the large groups, and the step repeats with a higher size limit
until no groups remain. Any number of large groups with identical members collapse into one class.

Large groups that only partly overlap leave nearly as many classes as items. Once the remaining
groups have fewer combinations than class pairs, each group is encoded as one bit of a bitmask, and
``plans.masks`` finds the nearest neighbours at a cost that stops growing with the number of items.
"""

from dataclasses import dataclass
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize
from cinetill.plans.masks import MAX_WIDTH, top_n_by_shared_bits
from cinetill.plans.pairs import TILE_SIZE, meetings
from cinetill.plans.ranking import top_k

# Multiplier applied to the group size limit at each level.
_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class _PairedLevel:
    """Equivalence classes of the previous level, their ``lowest`` ids and shared group counts."""

    classes: DataFrame
    lowest: DataFrame
    counts: DataFrame

    def with_more(self, pairs: DataFrame) -> DataFrame:
        """Add ``more``, the number of groups that classes ``a <= b`` share at this level."""
        return lookup_join(
            pairs, self.counts.toDF("a", "b", "more"), ["a", "b"], "left"
        )

    def offers(self, higher_levels: list["_Level"]) -> DataFrame:
        """Return each class's candidate neighbours: the lowest ids of co-occurring classes."""
        class_pairs = _symmetrize_pairs(
            _with_total_shared_counts(self.counts, higher_levels)
        )
        candidates = lookup_join(
            class_pairs, self.lowest.toDF("partner", "id"), "partner"
        )
        return candidates.selectExpr("item", "id as partner", "shared")


@dataclass(frozen=True)
class _MaskedLevel:
    """A final level whose classes are bitmasks of its groups, with the ``best`` ids per mask."""

    classes: DataFrame
    best: DataFrame

    def with_more(self, pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("more", F.expr("bit_count(a & b)"))

    def offers(self, higher_levels: list["_Level"]) -> DataFrame:
        return self.best.selectExpr("mask as item", "id as partner", "shared")


_Level = _PairedLevel | _MaskedLevel


def find_nearest_neighbours(
    memberships: DataFrame, k: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each item's top ``k`` neighbours by ``shared`` groups, breaking ties by lowest id.

    ``memberships`` are distinct, non-null ``(group, item)`` rows, and items are bigints.
    """
    pairs, large_groups = _pair_small_groups(memberships, tile_size, tile_size)
    # Keep k + 1 per class, since an item can appear among its own class's neighbours.
    levels = _levels(large_groups, k + 1, tile_size)
    inherited = None
    for index, level in reversed(list(enumerate(levels))):
        ranked = _rank_candidates(level.offers(levels[index + 1 :]), inherited, k + 1)
        inherited = lookup_join(
            level.classes, ranked.withColumnRenamed("item", "class"), "class"
        )
    class_candidates = inherited.filter("item != partner") if levels else None
    return _rank_candidates(
        _symmetrize_pairs(_with_total_shared_counts(pairs.filter("a != b"), levels)),
        class_candidates,
        k,
    )


def _levels(memberships: DataFrame, n: int, tile_size: int) -> list[_Level]:
    levels, size_limit = [], tile_size
    lowest_ids = memberships.selectExpr("item", "item as id").distinct()
    while not memberships.isEmpty():
        # Identify each class by a 128-bit hash of its groups to avoid collecting them into a list.
        hash_parts = (
            F.bit_xor(F.xxhash64(F.lit(seed), "group")).alias(seed) for seed in "xy"
        )
        classes = materialize(
            memberships.groupBy("item").agg(F.struct(*hash_parts).alias("class"))
        )
        class_memberships = lookup_join(memberships, classes, "item").selectExpr(
            "group", "class as item"
        )
        class_memberships = materialize(class_memberships.distinct())
        if groups := _select_groups_to_mask(class_memberships, tile_size):
            return [*levels, _build_masked_level(memberships, groups, lowest_ids, n)]
        lowest_ids = _get_lowest_ids_per_class(lowest_ids, classes, n)
        size_limit = size_limit * _GROWTH_FACTOR
        counts, memberships = _pair_small_groups(
            class_memberships, size_limit, tile_size
        )
        levels.append(_PairedLevel(classes, lowest_ids, materialize(counts)))
    return levels


def _get_lowest_ids_per_class(
    lowest_ids: DataFrame, classes: DataFrame, n: int
) -> DataFrame:
    ids = lookup_join(lowest_ids, classes, "item").selectExpr("class as item", "id")
    return top_k(ids, "item", ["id"], n).drop("place")


def _select_groups_to_mask(memberships: DataFrame, tile_size: int) -> list:
    """Return all groups if any exceeds a tile and bitmasks are cheaper than pairing, else none."""
    sizes = dict(memberships.groupBy("group").count().take(MAX_WIDTH + 1))
    num_pairs = sum(comb(size, 2) for size in sizes.values())
    use_masks = max(sizes.values()) > tile_size and 2 ** len(sizes) <= min(
        num_pairs, 2**MAX_WIDTH
    )
    return sorted(sizes) if use_masks else []


def _build_masked_level(
    memberships: DataFrame, groups: list, lowest_ids: DataFrame, n: int
) -> _MaskedLevel:
    position = F.array_position(F.lit(groups), F.col("group")).cast("int") - 1
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
    classes = materialize(memberships.groupBy("item").agg(F.bit_or(bit).alias("class")))
    ids_by_mask = _get_lowest_ids_per_class(lowest_ids, classes, n).toDF("mask", "id")
    return _MaskedLevel(classes, top_n_by_shared_bits(ids_by_mask, len(groups), n))


def _pair_small_groups(
    memberships: DataFrame, size_limit: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return co-occurrence counts (``a <= b``) for small groups, and the remaining memberships."""
    sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    sizes = materialize(sizes.filter(F.col("size") > tile_size))
    with_sizes = lookup_join(memberships, sizes, "group", "left").fillna(
        {"size": tile_size}
    )
    small_groups = with_sizes.filter(F.col("size") <= size_limit)
    member_pairs = meetings(
        small_groups.withColumn("tiles", F.ceil(F.col("size") / tile_size))
    )
    a = F.least("x.item", "y.item").alias("a")
    b = F.greatest("x.item", "y.item").alias("b")
    pairs = member_pairs.select(a, b).union(small_groups.select("item", "item"))
    large_groups = lookup_join(
        memberships, sizes.filter(F.col("size") > size_limit), "group", "left_semi"
    )
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared")), materialize(
        large_groups
    )


def _with_total_shared_counts(
    pairs: DataFrame, higher_levels: list[_Level]
) -> DataFrame:
    """Add the groups shared at higher levels to each pair's ``shared`` count."""
    pairs = pairs.withColumn("pair", F.struct("a", "b"))
    for level in higher_levels:
        for side in "ab":
            pairs = lookup_join(
                pairs, level.classes.toDF(side, f"class_{side}"), side, "left"
            )
        both_matched = F.col("class_a").isNotNull() & F.col("class_b").isNotNull()
        class_pair = {
            "a": F.least("class_a", "class_b"),
            "b": F.greatest("class_a", "class_b"),
        }
        pairs = pairs.select(
            "pair",
            "shared",
            *(F.when(both_matched, class_pair[s]).alias(s) for s in "ab"),
        )
        pairs = level.with_more(pairs)
        pairs = pairs.selectExpr("pair", "a", "b", "shared + nvl(more, 0) as shared")
    return pairs.select("pair.*", "shared")


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    both_directions = "inline(array_distinct(array(struct(a item, b partner), struct(b item, a partner))))"
    return pairs.selectExpr(both_directions, "shared")


def _rank_candidates(
    candidates: DataFrame, inherited: DataFrame | None, n: int
) -> DataFrame:
    """Return the top ``n`` candidates per item, including those inherited from its class."""
    order_by = [F.desc("shared"), "partner"]
    ranked = top_k(candidates, "item", order_by, n)
    if inherited is None:
        return ranked
    combined = ranked.select(candidates.columns).union(
        inherited.select(candidates.columns)
    )
    deduplicated = combined.groupBy("item", "partner").agg(
        F.max("shared").alias("shared")
    )
    return top_k(deduplicated, "item", order_by, n)
