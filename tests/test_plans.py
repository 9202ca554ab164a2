"""Distributed algorithms match plain Python reference implementations, including on skewed data."""

import re
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise, permutations
from pathlib import Path
from random import Random
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cinetill.plans import allocation, ordering, pairs
from cinetill.plans.allocation import find_unfulfillable_orders
from cinetill.plans.graphs import connected_components, compute_shortest_distances
from cinetill.plans.joins import lookup_join, semi_join, salted_join, anti_join
from cinetill.plans.lineage import (
    delete_materialized,
    materialize,
    get_app_checkpoint_dir,
    temporary_results,
)
from cinetill.plans.narrowing import filter_by_keys
from cinetill.plans.ordering import BLOCK_COLUMN, BlockWindow, assign_ids, number_rows
from cinetill.plans.pairs import find_repeated_pairs
from cinetill.plans.partners import find_nearest_neighbours
from cinetill.plans.pattern_join import count_pattern_hits
from cinetill.plans.ranking import top_k
from tests.support import to_multiset, timestamp_at_minute, get_physical_plan, settings

pytestmark = pytest.mark.usefixtures("many_partitions")

MEMBERSHIPS_SCHEMA = "group bigint, item bigint"
CLAIMS_SCHEMA = "orderid bigint, ts timestamp_ntz, event_id bigint, prod_id bigint, quantity bigint, stock int"


def test_hot_key_spans_blocks_and_running_aggregates_carry_over(frame):
    rng = Random(1)
    rows = [
        (rng.choice([0, 5, 5, 5, 5, 9]), n, rng.randrange(-3, 9)) for n in range(400)
    ]
    window = BlockWindow(["key"], ["position"])
    blocks = window.cut(frame("key int, position int, value int", rows))
    value = F.col("value")
    result = window.preceding(
        blocks,
        sums={"total": value},
        maxima={"peak": value * 3 - F.col("position") % 7},
    )

    def get_expected_row(key, position):
        preceding = [(n, v) for k, n, v in rows if k == key and n < position]
        return (
            position,
            sum(v for _, v in preceding),
            max((v * 3 - n % 7 for n, v in preceding), default=None),
        )

    assert blocks.filter("key = 5").select(BLOCK_COLUMN).distinct().count() >= 4
    assert to_multiset(result, "position", "total", "peak") == to_multiset(
        get_expected_row(k, n) for k, n, _ in rows
    )


def test_only_hot_keys_are_split_into_blocks(frame, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 100)
    rng = Random(2)
    rows = [
        (rng.choice([0, 5, 5, 5, 5, 9]), n, rng.randrange(-3, 9)) for n in range(400)
    ]
    df = frame("key int, position int, value int", rows)
    expected = to_multiset(
        (n, sum(v for k, _, v in rows[: n + 1] if k == key)) for key, n, _ in rows
    )

    hot_keys = ordering.find_hot_keys(df, "key")
    assert hot_keys == [5]
    blocks = (
        BlockWindow(["key"], ["position"], hot_keys)
        .cut(df)
        .select("key", BLOCK_COLUMN)
        .distinct()
    )
    assert (
        blocks.filter("key = 5").count() >= 4 and blocks.filter("key != 5").count() == 2
    )
    for known_hot_keys in (hot_keys, []):
        window = BlockWindow(["key"], ["position"], known_hot_keys)
        totals = window.running_total(df, F.col("value"), "total")
        assert to_multiset(totals, "position", "total") == expected


def test_running_total_supports_descending_order_with_nulls_last(frame):
    rows = [(1, None if n % 10 == 0 else n % 17, n) for n in range(100)]
    window = BlockWindow(["key"], [F.desc_nulls_last("day"), "id"])
    result = window.running_total(
        frame("key int, day int, id int", rows), F.col("id"), "total"
    )
    ids = [
        n
        for _, day, n in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
    ]
    assert to_multiset(result, "id", "total") == to_multiset(zip(ids, accumulate(ids)))


def test_row_numbering_has_no_gaps_and_avoids_single_partition(frame):
    keys = Random(2).sample(range(-(10**12), 10**12), 300)
    numbered = number_rows(frame("key bigint", zip(keys)), ["key"], "number")
    assert to_multiset(numbered, "number", "key") == to_multiset(
        enumerate(sorted(keys), start=1)
    )
    assert "SinglePartition" not in get_physical_plan(numbered)


@pytest.mark.parametrize(("existing", "first"), [([], 1), ([3, 40], 41), ([-9], -8)])
def test_assign_ids_starts_after_max_existing_id(frame, existing, first):
    result = assign_ids(
        frame("name string", zip("bca")),
        frame("id bigint", zip(existing)),
        "id",
        ["name"],
    )
    assert to_multiset(result, "id", "name") == to_multiset(
        enumerate("abc", start=first)
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_is_exact_below_and_above_window_group_limit_threshold(spark, k):
    df = spark.range(5000).withColumn("key", (F.col("id") % 10 == 0).cast("int"))
    result = top_k(df, "key", [F.desc("id")], k)
    groups = [
        [n for n in range(4999, -1, -1) if (n % 10 == 0) == key] for key in (0, 1)
    ]
    assert to_multiset(result, "place", "id") == to_multiset(
        p for ids in groups for p in enumerate(ids[:k], start=1)
    )


def test_lookup_join_handles_skew_when_right_side_is_aggregated(spark):
    facts = spark.range(60_000, numPartitions=12).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("key"),
        F.hash("id").alias("load"),
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_conf):
        joined = lookup_join(facts, facts.groupBy("key").count(), "key")
        assert len(joined.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined)


def test_semi_and_anti_joins_handle_duplicate_and_null_keys(frame):
    left = frame("value string, key int", [("a", 1), ("a", 1), ("b", 2), ("c", None)])
    right = frame("key int", [(1,), (1,), (None,)])
    assert to_multiset(semi_join(left, right, "key")) == to_multiset(
        [("a", 1), ("a", 1)]
    )
    assert to_multiset(anti_join(left, right, "key")) == to_multiset(
        [("b", 2), ("c", None)]
    )


def test_salted_join_matches_plain_join(frame):
    left = frame("key int, a int", [(n % 2, n // 3) for n in range(30)])
    right = frame("key int, b int", [(0, 1), (0, 1), (0, 2), (7, 3), (None, 4)])
    assert to_multiset(
        salted_join(left, right, "key", rows_per_salt=10)
    ) == to_multiset(left.join(right, "key"))


def test_salt_count_scales_with_output_rows_per_key(spark):
    df = spark.range(220).select((F.col("id") < 200).alias("heavy"), "id")
    joined = salted_join(df, df.toDF("heavy", "other"), "heavy", rows_per_salt=500)
    key_partitions = joined.select("heavy", F.spark_partition_id()).distinct()
    assert to_multiset(key_partitions, "heavy") == {(True,): 8, (False,): 1}


def test_filter_by_keys_pushes_down_range_predicates(spark, frame):
    df = materialize(spark.range(-5, 9000).union(spark.range(2**62, 2**62 + 2)))
    keys = frame("id bigint", zip([-3, 7, 7, None, 2**62 + 1, -(2**63)]))
    filtered = filter_by_keys(df, keys, "id")
    assert to_multiset(filtered) == to_multiset(zip([-3, 7, 2**62 + 1]))
    assert "And(GreaterThanOrEqual(id,-3),LessThanOrEqual(id,7))" in get_physical_plan(
        filtered
    )
    assert (
        to_multiset(filter_by_keys(df, 7, "id"))
        == to_multiset(filter_by_keys(df, [7, 7, -9], "id"))
        == {(7,): 1}
    )
    assert filter_by_keys(df, keys.limit(0), "id").isEmpty()


def generate_random_groups(seed: int) -> dict[int, set[int]]:
    """Generate many small random groups and a few large ones of varying size."""
    rng = Random(seed)
    sizes = [50, 35, 25, 20, 18, 17, 17, 1, *(rng.randrange(2, 7) for _ in range(40))]
    rng.shuffle(sizes)
    return {
        group: set(rng.sample(range(-5, 55), size)) for group, size in enumerate(sizes)
    }


def to_membership_rows(groups: dict[int, set[int]]) -> list[tuple[int, int]]:
    return [(group, item) for group, items in groups.items() for item in items]


def test_repeated_pairs_match_brute_force(frame):
    groups = generate_random_groups(3)
    groups_by_pair = defaultdict(list)
    for group, items in groups.items():
        for pair in combinations(sorted(items), 2):
            groups_by_pair[pair].append(group)
    result = find_repeated_pairs(
        frame(MEMBERSHIPS_SCHEMA, to_membership_rows(groups)), tile_size=4
    )
    assert to_multiset(result) == to_multiset(
        (*p, len(gs), min(gs)) for p, gs in groups_by_pair.items() if len(gs) > 1
    )


@pytest.mark.parametrize("k", [2, 40])
def test_nearest_neighbours_match_brute_force(frame, k):
    groups = generate_random_groups(4)
    cooccurrences = defaultdict(Counter)
    for items in groups.values():
        for item, neighbour in permutations(items, 2):
            cooccurrences[item][neighbour] += 1
    expected = [
        (item, rank, neighbour, shared_count)
        for item, counts in cooccurrences.items()
        for rank, (neighbour, shared_count) in enumerate(
            sorted(counts.items(), key=lambda c: (-c[1], c[0])), 1
        )
        if rank <= k
    ]
    result = find_nearest_neighbours(
        frame(MEMBERSHIPS_SCHEMA, to_membership_rows(groups)), k, tile_size=4
    )
    assert to_multiset(result, "item", "place", "partner", "shared") == to_multiset(
        expected
    )


def test_large_group_is_not_expanded_into_pairs(spark, frame):
    large_group = spark.range(200_000).select(
        F.lit(0).cast("bigint").alias("group"), F.col("id").alias("item")
    )
    memberships = large_group.union(
        frame(MEMBERSHIPS_SCHEMA, [(1, 7), (1, 9), (2, 7), (2, -1)])
    )
    assert to_multiset(find_repeated_pairs(memberships)) == to_multiset([(7, 9, 2, 0)])
    neighbours = find_nearest_neighbours(memberships, 2).filter("item = 7")
    assert to_multiset(neighbours, "partner", "shared") == to_multiset(
        [(9, 2), (-1, 1)]
    )


def test_overlap_of_large_groups_is_not_expanded_into_pairs(spark):
    memberships = spark.range(300_000).selectExpr(
        "explode(array(1L, 2L, 3L)) as group", "id as item"
    )
    neighbours = find_nearest_neighbours(
        memberships.filter("item % group = 0"), 2
    ).filter("item in (6, 9, 11)")
    assert to_multiset(neighbours, "item", "partner", "shared") == to_multiset(
        [(6, 0, 3), (6, 12, 3), (9, 0, 2), (9, 3, 2), (11, 0, 1), (11, 1, 1)]
    )


def test_identical_large_groups_generate_few_candidate_pairs(spark, frame, monkeypatch):
    candidate_dfs = []

    def capture_candidates(members):
        candidate_dfs.append(pairs.meetings(members))
        return candidate_dfs[-1]

    monkeypatch.setattr("cinetill.plans.partners.meetings", capture_candidates)
    large_groups = spark.range(50_000).selectExpr(
        "explode(sequence(1L, 20L)) as group", "id as item"
    )
    ranked = find_nearest_neighbours(
        large_groups.union(frame(MEMBERSHIPS_SCHEMA, [(0, 5), (0, 40_000)])), 10
    )
    ranked = materialize(ranked)
    assert (
        ranked.count() == 500_000
        and sum(candidates.count() for candidates in candidate_dfs) == 1
    )
    assert to_multiset(
        ranked.filter("item = 5"), "place", "partner", "shared"
    ) == to_multiset(
        [(1, 40_000, 21), *zip(range(2, 11), [0, 1, 2, 3, 4, 6, 7, 8, 9], [20] * 9)]
    )


@pytest.mark.parametrize("partitions", [1, 8])
def test_connected_components_handles_long_chains_and_hubs(frame, partitions):
    chain = Random(5).sample(range(100, 400), 300)
    edges = [*pairwise(chain), *((99, leaf) for leaf in range(50, 99)), (2, 1), (1, 2)]
    edges_df = frame(
        "high bigint, low bigint", [(max(edge), min(edge)) for edge in edges]
    )
    expected = (
        [(n, 100) for n in range(101, 400)]
        + [(n, 50) for n in range(51, 100)]
        + [(2, 1)]
    )
    assert to_multiset(
        connected_components(edges_df.repartition(partitions))
    ) == to_multiset(expected)


@pytest.mark.parametrize("length", [5, 24])
def test_distances_use_shortest_path_at_any_depth(frame, length):
    groups = {n: {n, n + 1} for n in range(length)} | {-1: {0, 2, -7}, -2: {-8, -9}}
    distances = compute_shortest_distances(
        frame(MEMBERSHIPS_SCHEMA, to_membership_rows(groups)),
        frame("item bigint", [(0,)]),
    )
    assert to_multiset(distances) == to_multiset(
        [(0, 0), (1, 1), (-7, 1), *((n, n - 1) for n in range(2, length + 1))]
    )


def to_claim_rows(orders: list[tuple], stock: dict[int, int]) -> list[tuple]:
    return [
        (o, ts, o, p, q, stock[p])
        for ts, o, quantities in orders
        for p, q in quantities.items()
    ]


def get_serial_rejections(orders: list[tuple], stock: dict[int, int]) -> list[tuple]:
    remaining, rejected = dict(stock), []
    for _, order, quantities in sorted(orders):
        if all(
            quantity <= remaining[product] for product, quantity in quantities.items()
        ):
            remaining |= {
                product: remaining[product] - quantity
                for product, quantity in quantities.items()
            }
        else:
            rejected.append((order,))
    return rejected


@pytest.mark.parametrize("piece_size", [2, 30, 10_000])
def test_allocation_matches_serial_processing(frame, piece_size):
    rng = Random(6)
    stock = {0: 45} | {product: rng.randrange(-1, 14) for product in range(1, 16)}
    orders = [
        (
            timestamp_at_minute(rng.randrange(30)),
            order,
            {rng.choice([0, rng.randrange(16)]): rng.randrange(1, 5) for _ in range(3)},
        )
        for order in range(90)
    ]
    rejected = find_unfulfillable_orders(
        frame(CLAIMS_SCHEMA, to_claim_rows(orders, stock)), piece_size
    )
    assert to_multiset(rejected) == to_multiset(get_serial_rejections(orders, stock))


@pytest.mark.parametrize("piece_size", [7, 10_000])
def test_allocation_with_chained_dependencies_matches_serial_processing(
    frame, piece_size
):
    rng = Random(3)
    stock = {product: rng.choice([2, 2, 2, 3]) for product in range(42)} | {-1: 14}
    orders = [
        (timestamp_at_minute(0), n, {n: 2, n + 1: 2, -1: rng.choice([1, 1, 2])})
        for n in range(40)
    ]
    rejected = find_unfulfillable_orders(
        frame(CLAIMS_SCHEMA, to_claim_rows(orders, stock)), piece_size
    )
    assert to_multiset(rejected) == to_multiset(get_serial_rejections(orders, stock))


def test_allocation_spreads_scarce_hot_product_across_tasks(frame, monkeypatch):
    rng = Random(8)
    stock = {0: 700} | {product: rng.randrange(25) for product in range(1, 600)}
    orders = []
    for order in range(3000):
        products = [*rng.sample(range(1, 600), 2), *[0] * (order % 3 == 0)]
        quantities = {product: rng.choice([1, 1, 2, 3]) for product in products}
        orders.append((timestamp_at_minute(rng.randrange(500)), order, quantities))

    def capture_block_sizes(queues, decisions, original_sweep=allocation._sweep):
        if decisions is None:
            block_sizes.update(
                queues.filter("prod_id = 0").groupBy(BLOCK_COLUMN).count().collect()
            )
        return original_sweep(queues, decisions)

    block_sizes = {}
    monkeypatch.setattr(allocation, "_sweep", capture_block_sizes)
    monkeypatch.setattr(allocation, "_decide_pieces", Mock(side_effect=AssertionError))
    rejected = find_unfulfillable_orders(
        frame(CLAIMS_SCHEMA, to_claim_rows(orders, stock))
    )
    assert to_multiset(rejected) == to_multiset(get_serial_rejections(orders, stock))
    assert len(block_sizes) > 1 and max(block_sizes.values()) < 7000 / 8


@pytest.mark.parametrize("chains", [1, 100])
def test_chains_of_competing_orders_are_resolved_in_parallel(
    frame, monkeypatch, chains
):
    pass_spy = Mock(wraps=allocation._one_pass)
    monkeypatch.setattr(allocation, "_one_pass", pass_spy)
    orders = [1000 * chain + n for chain in range(chains) for n in range(300)]
    claims = [
        (n, timestamp_at_minute(0), n, product, 1, 1)
        for n in orders
        for product in (n, n + 1)
    ]
    rejected = find_unfulfillable_orders(frame(CLAIMS_SCHEMA, claims), piece_size=202)
    assert (
        to_multiset(rejected) == to_multiset(zip(orders[1::2]))
        and pass_spy.call_count == 3
    )


def test_pattern_join_matches_brute_force(frame):
    rng = Random(7)
    texts = [
        "".join(rng.choices("aaab\\\n🎬%.($", k=rng.randrange(16))) for _ in range(80)
    ]
    patterns = {
        "".join(rng.choices("aaab\\🎬%%__.($", k=rng.randrange(7))) for _ in range(150)
    }
    patterns |= {text[1:11] for text in texts[:20]} | {
        "",
        "%",
        "_%__",
        "_" * 15,
        "_" * 16,
    }

    def search_pattern(pattern, text):
        regex = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in pattern)
        return re.search(regex, text, re.DOTALL)

    texts_df = frame("id int, text string", enumerate(texts)).withColumn(
        "shelf", F.col("id") % 16
    )
    hit_counts = count_pattern_hits(
        frame("pattern string", zip(patterns)), texts_df, "id", per="shelf"
    )
    assert to_multiset(hit_counts) == to_multiset(
        (pattern, bucket, len(hits), hits[0])
        for pattern in patterns
        for bucket in range(16)
        if (
            hits := [
                n
                for n in range(bucket, len(texts), 16)
                if search_pattern(pattern, texts[n])
            ]
        )
    )


def test_pattern_is_found_at_end_of_long_text(frame):
    texts = frame("id int, text string", [(1, "lorem ipsum " * 50_000 + "the 🎬 end")])
    hit_counts = count_pattern_hits(
        frame("pattern string", zip(["m the 🎬 end", "end_"])), texts, "id", "id"
    )
    assert to_multiset(hit_counts, "pattern") == to_multiset([("m the 🎬 end",)])


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_temporary_results_deletes_only_intermediates_created_in_scope(spark):
    existing_file = get_first_input_file(materialize(spark.range(3)))
    with temporary_results(spark) as retain:
        temp_file = get_first_input_file(materialize(spark.range(3)))
        result_file = get_first_input_file(retain(spark.range(3)))
        assert temp_file.exists()
    assert existing_file.exists() and result_file.exists() and not temp_file.exists()
    assert existing_file.is_relative_to(urlparse(get_app_checkpoint_dir(spark)).path)


def test_delete_materialized_ignores_external_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(spark.range(3))
    delete_materialized(external_df, materialized_df)
    assert (
        get_first_input_file(external_df).exists()
        and not get_first_input_file(materialized_df).exists()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_app_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_configured_checkpoint_dir_takes_precedence_over_local_dir():
    context = SimpleNamespace(
        applicationId="app-7", getCheckpointDir=lambda: "file:/tmp/mine"
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert get_app_checkpoint_dir(session) == "hdfs:///work/cinetill-app-7"
