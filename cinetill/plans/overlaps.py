"""Exact nearest-neighbour search over genre sets by overlap, without an all-pairs comparison.

Two sets share at least ``m`` genres if they have a common subset of that size, so candidates come
from an equi-join on subsets, keeping only the newest few per subset. The search starts at the
highest overlap: each set queries the subsets that omit none of its genres, then one, two and so on,
and stops once it has enough neighbours. The more sets there are, the sooner that happens. The work
per set depends on its width (number of genres), not on the number of sets.

A set is *wide* if its next subsets would outnumber the candidates that share its rarest genres. It
is then compared with those candidates instead, as in a prefix-filtered set-similarity join, so each
set uses the cheaper of the two strategies.

Sets have the columns ``set_id``, ``age`` and ``genres``, a sorted array without duplicates.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from itertools import accumulate
from math import comb
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetill.plans.joins import lookup_join, salted_join, force_shuffle_join
from cinetill.plans.lineage import materialize, supersede
from cinetill.plans.ranking import top_k

# Given the number of shared genres and a set's width, returns whether the other set is related. It
# must accept both Columns and plain numbers, and hold for one contiguous range of overlaps.
OverlapPredicate = Callable[[Any, Any], Any]

# Maps each set width to overlap sizes, in descending order.
_LevelsByWidth = dict[int, list[int]]

# In the first pass, a set queries as many overlap levels as fit in this many subsets. The budget is
# multiplied by _BUDGET_GROWTH_FACTOR after each pass.
_INITIAL_BUDGET = 64
_BUDGET_GROWTH_FACTOR = 4

# Enumerating up to this many subsets is cheaper than checking whether the set should be wide.
_ENUMERATION_THRESHOLD = 256
_UNBOUNDED_COUNT = 2**62

# A subset is identified by a 128-bit digest, the XOR of its genres' hashes, so it is never built.
_DIGEST_COLUMNS = ("low", "high")
_PAIR_EXPRS = (
    "own_id",
    "genres",
    "size(array_except(genres, other)) as lacking",
    "age",
    "set_id",
)


def find_nearest_sets(
    sets: DataFrame, n: int, is_related: OverlapPredicate
) -> DataFrame:
    """Return each set's top ``n`` related supersets and its top ``n`` other related sets.

    Each row has the set's ``own_id`` and ``genres``, the neighbour's ``set_id`` and ``age``, and the
    number of genres the neighbour is ``lacking``. Ranking is by fewest missing genres, then newest.
    """
    sets = sets.withColumns({"asks": F.lit(True), "wide": F.lit(False)})
    widths = _get_enumerated_widths(sets)
    levels = {
        w: [overlap for overlap in range(w, 0, -1) if is_related(overlap, w)]
        for w in widths
    }
    neighbours = sets.limit(0).selectExpr(
        "set_id as own_id", "genres", "0 as lacking", "age", "set_id"
    )
    budget, postings = _INITIAL_BUDGET, None
    while query_levels := _plan_next_levels(widths, levels, budget):
        sizes = {
            size for width_levels in query_levels.values() for size in width_levels
        }
        costs = {
            w: min(sum(comb(w, size) for size in sizes), _UNBOUNDED_COUNT)
            for w in widths
        }
        if max(costs.values()) > _ENUMERATION_THRESHOLD:
            if postings is None:
                postings = build_rare_genre_postings(sets, is_related)
                sets = sets.join(_estimate_candidate_counts(postings), "set_id")
            is_wide = _lookup_by_width(costs, "bigint") > F.greatest(
                "meetings", F.lit(_ENUMERATION_THRESHOLD)
            )
            sets = supersede(sets.withColumn("wide", F.col("wide") | is_wide), sets)
            widths = _get_enumerated_widths(sets)
            if not (query_levels := _plan_next_levels(widths, levels, budget)):
                break
        subsets = _enumerate_subsets(sets.filter("not wide"), widths, query_levels)
        top_pairs = _select_top_pairs(
            neighbours.unionByName(meet_by_subset(subsets, n)), n
        )
        levels |= {w: levels[w][len(query_levels[w]) :] for w in query_levels}
        if not any(levels[w] for w in query_levels):
            neighbours = top_pairs
            break
        neighbours = supersede(top_pairs, neighbours)
        sets = supersede(_mark_completed_sets(sets, neighbours, n), sets)
        widths, budget = _get_enumerated_widths(sets), budget * _BUDGET_GROWTH_FACTOR
    if postings is None:
        return neighbours
    return _select_top_pairs(
        neighbours.unionByName(_join_on_rare_genres(sets, postings, is_related)), n
    )


def meet_by_subset(subsets: DataFrame, n: int) -> DataFrame:
    """Find candidates for each active set (``asks``), including its top ``n`` at the given overlaps.

    For each of its subsets, a set queries the newest sets that contain the subset but not one
    excluded genre from the rest of the set. The exclusion stops supersets from displacing partial
    matches, and any other candidate that ranks higher is itself a better neighbour.
    """
    query_keys = [*_DIGEST_COLUMNS, "excluded"]
    queries = subsets.filter("asks").selectExpr(
        *query_keys, "set_id as own_id", "genres"
    )
    candidates = subsets.selectExpr(
        *_DIGEST_COLUMNS, "genres as other", "age", "set_id"
    )
    matches = salted_join(
        candidates, queries.select(query_keys).distinct(), _DIGEST_COLUMNS
    )
    matches = matches.filter("not arrays_overlap(other, excluded)")
    top_matches = top_k(matches, query_keys, ["age", "set_id"], n)
    return lookup_join(queries, force_shuffle_join(top_matches), query_keys).selectExpr(
        *_PAIR_EXPRS
    )


def build_rare_genre_postings(
    sets: DataFrame, is_related: OverlapPredicate
) -> DataFrame:
    """Rank each set's genres by descending frequency, and add the minimum overlap as ``needed``.

    If two sets share ``needed`` genres, the rarest of them has ``place >= needed`` in both sets,
    so the more frequent genres ranked before that never have to be used as join keys.
    """
    size = F.size("genres")
    min_overlap = F.array_min(
        F.filter(F.sequence(F.lit(1), size), lambda overlap: is_related(overlap, size))
    )
    postings = sets.withColumn("needed", min_overlap).select(
        "set_id", "needed", F.explode("genres").alias("genre")
    )
    postings_with_counts = lookup_join(
        postings, postings.groupBy("genre").count(), "genre"
    )
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("count"), "genre")
    return materialize(
        postings_with_counts.withColumn("place", F.row_number().over(frequency_window))
    )


def wide_candidates(postings: DataFrame) -> DataFrame:
    """Return the candidate ``(own_id, set_id)`` pairs in which at least one set is ``wide``.

    The join key includes the bit length of ``needed``, which prunes sets with too few genres.
    """
    queries = postings.filter("place >= needed").selectExpr(
        "set_id as own_id", "needed", "genre", "wide", "length(bin(needed)) as bits"
    )
    candidates = postings.selectExpr(
        "set_id",
        "place",
        "genre",
        "explode(array_distinct(array(true, not wide))) as wide",
    ).selectExpr("*", "explode(sequence(1, length(bin(place)))) as bits")
    matches = salted_join(candidates, queries, ["genre", "wide", "bits"]).filter(
        "place >= needed"
    )
    return matches.select("own_id", "set_id").distinct()


def _get_enumerated_widths(sets: DataFrame) -> dict[int, bool]:
    """Map each width among the non-wide sets to whether any set of that width is still active."""
    return dict(
        sets.filter("not wide")
        .groupBy(F.size("genres"))
        .agg(F.bool_or("asks"))
        .collect()
    )


def _plan_next_levels(
    widths: Mapping[int, bool], levels: _LevelsByWidth, budget: int
) -> _LevelsByWidth:
    """Select the next overlap levels that fit the budget for each active width, at least one each."""

    def count_levels_in_budget(width: int) -> int:
        costs = accumulate(comb(width, size) for size in levels[width])
        return max(sum(cost <= budget for cost in costs), 1)

    return {
        w: levels[w][: count_levels_in_budget(w)]
        for w, is_active in widths.items()
        if is_active and levels[w]
    }


def _enumerate_subsets(
    sets: DataFrame, widths: Iterable[int], asked: _LevelsByWidth
) -> DataFrame:
    """Enumerate the subsets of every size that any set queries, each with one ``excluded`` genre.

    A subset is encoded as increasing positions in the set: those of its genres or, if fewer, those
    of the omitted genres. Each position is one ``explode``, so no array of subsets is ever built.
    """
    sizes = sorted({size for width_levels in asked.values() for size in width_levels})
    specs_by_width = {
        w: [
            {
                "picks": min(size, w - size),
                "drops": 2 * size > w,
                "asked": size in asked.get(w, ()),
            }
            for size in sizes
            if size <= w
        ]
        for w in widths
    }
    spec_cols = F.inline(
        _lookup_by_width(
            specs_by_width, "array<struct<picks: int, drops: boolean, asked: boolean>>"
        )
    )
    set_digests = (
        f"aggregate(genres, 0L, (x, g) -> x ^ xxhash64('{h}', g)) as {h}"
        for h in _DIGEST_COLUMNS
    )
    subsets = sets.selectExpr("*", "0 as place_0", *set_digests).select("*", spec_cols)
    steps = range(
        1,
        max(1, *(spec["picks"] for specs in specs_by_width.values() for spec in specs))
        + 1,
    )
    for n in steps:
        next_positions = f"sequence(place_{n - 1} + 1, size(genres) - picks + {n})"
        subsets = subsets.selectExpr(
            "*", f"explode_outer(if(picks >= {n}, {next_positions}, null)) as place_{n}"
        )

    def build_digest_expr(column: str) -> str:
        hashes = (
            f"nvl2(place_{n}, xxhash64('{column}', genres[place_{n} - 1]), 0)"
            for n in steps
        )
        return f"if(drops, {column}, 0) ^ {' ^ '.join(hashes)} as {column}"

    first_gap = " + ".join(["1", *(f"int(place_{n} <=> {n})" for n in steps)])
    excluded = (
        f"slice(genres, if(drops, nvl(place_1, size(genres) + 1), {first_gap}), 1)"
    )
    set_exprs = ("asks and asked as asks", "genres", "age", "set_id")
    return subsets.selectExpr(
        *map(build_digest_expr, _DIGEST_COLUMNS), f"{excluded} as excluded", *set_exprs
    )


def _lookup_by_width(values: Mapping[int, Any], kind: str) -> Column:
    lookup_map = F.from_json(F.lit(json.dumps(values)), f"map<string, {kind}>")
    return lookup_map[F.size("genres").cast("string")]


def _select_top_pairs(pairs: DataFrame, n: int) -> DataFrame:
    pairs = pairs.distinct().withColumn("has_all", F.col("lacking") == 0)
    top_pairs = top_k(pairs, ["own_id", "has_all"], ["lacking", "age", "set_id"], n)
    return top_pairs.drop("has_all", "place")


def _mark_completed_sets(sets: DataFrame, neighbours: DataFrame, n: int) -> DataFrame:
    neighbour_counts = (
        neighbours.filter("lacking > 0")
        .groupBy(F.col("own_id").alias("set_id"))
        .count()
    )
    is_active = F.coalesce("count", F.lit(0)) < n
    return (
        sets.join(neighbour_counts, "set_id", "left")
        .withColumn("asks", is_active)
        .drop("count")
    )


def _estimate_candidate_counts(postings: DataFrame) -> DataFrame:
    """Compute an upper bound on each set's rare-genre matches, as either query or candidate."""
    probes = postings.groupBy("genre").agg(
        F.expr("count_if(place >= needed) as probes")
    )
    per_set = lookup_join(postings, probes, "genre").groupBy("set_id")
    return per_set.agg(
        F.expr("sum(probes + if(place >= needed, count, 0)) as meetings")
    )


def _join_on_rare_genres(
    sets: DataFrame, postings: DataFrame, is_related: OverlapPredicate
) -> DataFrame:
    candidates = wide_candidates(
        lookup_join(postings, sets.select("set_id", "wide"), "set_id")
    )
    with_query_genres = lookup_join(
        candidates, sets.selectExpr("set_id as own_id", "genres"), "own_id"
    )
    pairs = lookup_join(
        with_query_genres, sets.withColumnRenamed("genres", "other"), "set_id"
    )
    overlap = F.size(F.array_intersect("genres", "other"))
    return pairs.filter(is_related(overlap, F.size("genres"))).selectExpr(*_PAIR_EXPRS)
