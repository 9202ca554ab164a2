"""Near-duplicate detection with MinHash LSH, using odd sketches to filter candidate pairs.

Documents with identical shingle sets collapse into one node. Nodes that share a band fall into the
same bucket, where their sketches are compared. Only pairs that pass are joined to their texts and
verified on the full shingle sets.

Buckets are split into blocks, and their pairs are never materialized. First, each node is linked to
at most one node with a lower id: the lowest high-confidence match, or else the most similar. This
connects a large cluster of near duplicates in linear work, after which only cross-component pairs
matter. An exhaustive pass compares all of those in tiles (pairs of blocks), so blocking loses no
candidates. Most fall just below the threshold and are pruned by an exact bound from a second sketch
before any text is fetched.

Pages generated from one template also inflate buckets without reaching the threshold. A node is
flagged ``aloof`` if it has too many unique shingles to match any other flagged node, so comparisons
between flagged nodes can be skipped.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.llm import arrays, corpus, sketches
from cinetill.llm.sketches import Similarity
from cinetill.plans.graphs import contract_to_stars
from cinetill.plans.joins import lookup_join, semi_join
from cinetill.plans.lineage import (
    materialize,
    repartition_like,
    supersede,
    temporary_results,
)
from cinetill.plans.ordering import number_rows

BLOCK_SIZE = 512

# A long text takes one extra slot in its block per this many shingles.
_SHINGLES_PER_SLOT = 4096
# An exhaustive pass is large if it would replicate the average member to more tiles than this.
_LARGE_PASS_THRESHOLD = 4
_NEIGHBOUR_WINDOW = 128
_PAIR_BATCH_SIZE = 4096
_TILE_KEY = ["bucket", "low_block", "high_block"]
_TILE_KEY_SCHEMA = "bucket long, low_block long, high_block long"


def find_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group documents into connected components by shingle set similarity.

    Returns ``doc_id, n_shingles, component_id, kept`` for every input row. ``component_id`` is the
    group's smallest id, or null if it has none, and ``kept`` flags the rows with that id. A null
    text, or one without words, forms its own group. Every edge is verified on the full sets. A pair
    right at the threshold is missed about once in 100,000 times, a more similar one far less often.
    ``block_size`` limits how many nodes are compared together and never changes the result.
    """
    return _group_near_duplicates(documents, similarity, block_size).select(
        "key.doc_id",
        "n_shingles",
        F.col("winner.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("winner.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicates`` group."""
    return corpus.keep_canonical_rows(
        documents, _group_near_duplicates(documents, similarity, block_size)
    )


def _group_near_duplicates(
    documents: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Map each row's ``key`` to the canonical key of its group, ``winner``."""
    with temporary_results(documents.sparkSession) as keep:
        signature = arrays.map_texts(
            similarity.signatures, sketches.SIGNATURE_SCHEMA, corpus.text()
        )
        signatures = documents.select(corpus.row_key(), signature.alias("signature"))
        rows = materialize(signatures.select("key", "signature.*"))
        first_row = F.min(F.struct("key", "n_shingles", "sketch", "bands")).alias(
            "first"
        )
        distinct_sets = rows.filter("n_shingles > 0").groupBy("digest").agg(first_row)
        nodes = number_rows(
            distinct_sets.select("digest", "first.*"), ["key"], "node", like=rows
        )

        stars = _ComponentFinder(documents, nodes, similarity, block_size).stars()
        roots = nodes.select(
            F.col("node").alias("component"), F.col("key").alias("winner")
        )
        node_roots = lookup_join(
            _with_component(nodes.select("node", "digest"), stars), roots, "component"
        )
        canonical_key = F.coalesce("winner", "key").alias("winner")
        grouped = lookup_join(rows, node_roots, "digest", "left").select(
            "key", "n_shingles", canonical_key
        )
        return keep(repartition_like(grouped, rows))


class _ComponentFinder:
    """Finds connected components among the nodes that share an LSH bucket with another node."""

    def __init__(
        self,
        documents: DataFrame,
        nodes: DataFrame,
        similarity: Similarity,
        block_size: int,
    ):
        self._nodes, self._similarity = nodes, similarity
        load = (1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_SLOT)) / block_size
        banded = nodes.select(
            "node", load.alias("load"), F.explode("bands").alias("bucket")
        )
        shared_buckets = (
            banded.groupBy("bucket")
            .agg(F.count("*").alias("size"), F.ceil(F.sum("load")).alias("blocks"))
            .filter("size > 1")
        )
        members = lookup_join(banded, shared_buckets, "bucket").drop("size")
        members = members.withColumns(
            {"component": F.col("node"), "aloof": F.lit(False)}
        )
        self._members = corpus.store(repartition_like(members, nodes))
        candidate_nodes = semi_join(nodes.select("node", "key"), self._members, "node")
        texts = documents.select(corpus.row_key(), corpus.text().alias("text"))
        texts = lookup_join(texts, candidate_nodes, "key").drop("key").distinct()
        self._texts = corpus.store(repartition_like(texts, nodes))

    def stars(self) -> DataFrame:
        """Return edges from each node (``high``) to the lowest node of its component (``low``).

        While the exhaustive pass would be large, add nearest-neighbour edges as long as each round
        at least halves its cost.
        """
        members, previous_cost = self._members, math.inf
        stars = self._joined(self._nearest_links(members))
        while True:
            members = supersede(
                repartition_like(_unresolved_buckets(members, stars), members), members
            )
            member_count, cost = members.agg(F.count("*"), F.sum(_tile_count())).first()
            if not member_count or cost <= _LARGE_PASS_THRESHOLD * member_count:
                break
            if 2 * cost > previous_cost:
                members = supersede(
                    _unresolved_buckets(self._marked_aloof(members), stars), members
                )
                break
            stars = self._joined(stars.union(self._nearest_links(members)))
            previous_cost = cost
        return self._joined(stars.union(self._remaining_links(members)))

    def _marked_aloof(self, members: DataFrame) -> DataFrame:
        """Set ``aloof`` on nodes that have too many unique shingles to match each other.

        Of two nodes, take the one with fewer unique shingles: ``own`` out of ``n`` in total. Their
        intersection has at most ``n - own`` shingles and their union at least ``n + own``.
        """
        shingle_lists = arrays.map_texts(
            self._similarity.shingle_lists, "array<long>", F.col("text")
        )
        shingles = semi_join(self._texts, members, "node").select(
            "node", F.explode_outer(shingle_lists)
        )
        frequencies = shingles.groupBy("col").agg(
            F.min("node").alias("node"), F.count("*").alias("n")
        )
        unique_counts = (
            frequencies.filter("n = 1").groupBy("node").agg(F.count("*").alias("own"))
        )
        predicate = f"100 * (n_shingles - own) < {self._similarity.percent} * (n_shingles + own)"
        flags = materialize(
            unique_counts.join(self._nodes, "node").selectExpr(
                "node", f"{predicate} as aloof"
            )
        )
        return lookup_join(members.drop("aloof"), flags, "node", "left").fillna(
            {"aloof": False}
        )

    def _joined(self, edges: DataFrame) -> DataFrame:
        return contract_to_stars(repartition_like(edges.distinct(), self._nodes))

    def _nearest_links(self, members: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("bucket", "node"), F.col("blocks"))
        blocks = members.withColumns(
            {"block": block, "low_block": block, "high_block": block}
        )
        candidates = self._compare(
            blocks,
            self._nodes.select("node", "n_shingles", "sketch"),
            _nearest_in_blocks,
            "node long, component long, estimate double, partner long, partner_component long",
        )
        best_match = F.min(
            F.struct(-F.col("estimate"), "partner", "partner_component")
        ).alias("best")
        pairs = candidates.groupBy("node", "component").agg(best_match)
        # Nearby nodes with the same partner share a tile, to limit replication of a hot partner's text.
        tiles = pairs.groupBy(
            "best.partner",
            "best.partner_component",
            F.expr(f"node div {_NEIGHBOUR_WINDOW} as block"),
        ).agg(
            F.expr(
                "collect_list(struct(node, component, array() as partners)) as nodes"
            )
        )
        partner_row = "struct(partner as node, partner_component as component, nodes.node as partners)"
        tile_key = ("partner as bucket", "block as low_block", "block as high_block")
        return self._confirm(
            tiles.selectExpr(*tile_key, f"inline(array_append(nodes, {partner_row}))")
        )

    def _remaining_links(self, members: DataFrame) -> DataFrame:
        """Compare every block of ``stray`` members with every block in its bucket."""
        member_hash = F.xxhash64("bucket", "node")
        stray_blocks = F.col("stray_blocks")
        block = F.when(F.col("stray"), F.pmod(member_hash, stray_blocks)).otherwise(
            stray_blocks + F.pmod(member_hash, F.col("blocks") - stray_blocks)
        )
        other_block = F.explode(F.sequence(F.lit(0), _tile_count() - 1))
        tiles = members.select(
            "*", block.alias("block"), other_block.alias("met")
        ).withColumns(
            {
                "low_block": F.least("block", "met"),
                "high_block": F.greatest("block", "met"),
            }
        )
        schema = f"{_TILE_KEY_SCHEMA}, node long, component long, partners array<long>"
        sketch = arrays.map_texts(
            self._similarity.full_sketches, "binary", F.col("text")
        )
        full_sketches = semi_join(self._texts, members, "node").select(
            "node", sketch.alias("full_sketch")
        )
        nodes = self._nodes.select("node", "n_shingles", "sketch", "bands").join(
            full_sketches, "node"
        )
        return self._confirm(self._compare(tiles, nodes, _candidates_in_tiles, schema))

    def _compare(
        self, tiles: DataFrame, nodes: DataFrame, compare_fn, schema: str
    ) -> DataFrame:
        with_sketches = lookup_join(
            tiles.select(*_TILE_KEY, "block", "node", "component"), nodes, "node"
        )
        return arrays.map_groups(
            with_sketches,
            _TILE_KEY,
            partial(compare_fn, self._similarity),
            schema,
            order=["block", "node"],
        )

    def _confirm(self, candidates: DataFrame) -> DataFrame:
        """Verify candidate pairs, shuffling each text once per tile rather than once per pair."""
        return arrays.map_groups(
            lookup_join(candidates, self._texts, "node"),
            _TILE_KEY,
            partial(_verify_candidates, self._similarity),
            "high long, low long",
        )


def _with_component(nodes: DataFrame, stars: DataFrame) -> DataFrame:
    joined = lookup_join(nodes, stars.withColumnRenamed("high", "node"), "node", "left")
    return joined.withColumn("component", F.coalesce("low", "node")).drop("low")


def _unresolved_buckets(members: DataFrame, stars: DataFrame) -> DataFrame:
    """Return the members of buckets that still have pairs to compare.

    Each bucket has a resolved subset that needs no internal comparisons: its largest component, or
    its ``aloof`` members if their load is greater. All other members are flagged ``stray``.
    """
    members = _with_component(members.select("bucket", "node", "load", "aloof"), stars)
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load"),
        F.expr("sum(if(aloof, load, 0))").alias("aloof_load"),
    )
    resolved_load = F.greatest(F.max("load"), F.sum("aloof_load"))
    stray_blocks = F.ceil(F.sum("load") - resolved_load)
    buckets = component_loads.groupBy("bucket").agg(
        F.when(F.max("load") == resolved_load, F.max_by("component", "load")).alias(
            "main"
        ),
        stray_blocks.alias("stray_blocks"),
        (stray_blocks + F.ceil(resolved_load)).alias("blocks"),
    )
    is_unresolved = F.coalesce(F.col("component") != F.col("main"), ~F.col("aloof"))
    members = lookup_join(members, buckets.filter("stray_blocks > 0"), "bucket")
    return members.withColumn("stray", is_unresolved).drop("main")


def _tile_count() -> Column:
    return F.when(F.col("stray"), F.col("blocks")).otherwise(F.col("stray_blocks"))


def _find_candidate_pairs(
    similarity: Similarity, tiles: pa.RecordBatch
) -> list[np.ndarray]:
    """Find the cross-component pairs in each tile that pass the size and sketch filters.

    Returns each pair's later row index, earlier row index and similarity estimate. The loop is
    vectorized across tiles: each iteration compares the next row of a tile's low block with the
    later rows of its high block.
    """
    bucket, low_block, high_block, block = arrays.numbers(tiles, *_TILE_KEY, "block")
    components, sizes = arrays.numbers(tiles, "component", "n_shingles")
    bits = sketches.as_matrix(tiles["sketch"])
    min_estimate = similarity.least_estimate
    later = np.flatnonzero(block == high_block)
    earlier = arrays.run_start_indices(arrays.changes(bucket, low_block, high_block))[
        later
    ]
    candidates = [(later[:0], later[:0], np.empty(0))]
    while (
        is_active := (earlier < later) & (block[earlier] == low_block[earlier])
    ).any():
        later = later[is_active]
        earlier = earlier[is_active]
        min_sizes = np.minimum(sizes[later], sizes[earlier])
        is_candidate = 100 * min_sizes >= similarity.percent * (
            sizes[later] + sizes[earlier] - min_sizes
        )
        is_candidate &= components[later] != components[earlier]
        left, right = later[is_candidate], earlier[is_candidate]
        estimates = sketches.estimate(bits[left], bits[right])
        candidates.append(
            tuple(
                column[estimates >= min_estimate] for column in (left, right, estimates)
            )
        )
        earlier = earlier + 1
    return [np.concatenate(column) for column in zip(*candidates)]


def _nearest_in_blocks(
    similarity: Similarity, blocks: pa.RecordBatch
) -> pa.RecordBatch:
    nodes, components = arrays.numbers(blocks, "node", "component")
    later, earlier, estimates = _find_candidate_pairs(similarity, blocks)
    estimates = np.minimum(estimates, similarity.sure_estimate)
    max_estimates = np.zeros(len(nodes))
    np.maximum.at(max_estimates, later, estimates)
    is_best = estimates == max_estimates[later]
    rows, first_indices = np.unique(later[is_best], return_index=True)
    partners = earlier[is_best][first_indices]
    return pa.record_batch(
        {
            "node": nodes[rows],
            "component": components[rows],
            "estimate": max_estimates[rows],
            "partner": nodes[partners],
            "partner_component": components[partners],
        }
    )


def _candidates_in_tiles(
    similarity: Similarity, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """List each row's candidate partners, emitting a pair only for its first shared band."""
    buckets, nodes = arrays.numbers(tiles, "bucket", "node")
    bands = tiles["bands"].flatten().to_numpy().reshape(-1, sketches.NUM_BANDS)
    bucket_band = (bands == buckets[:, None]).argmax(axis=1)
    later, earlier, _ = _find_candidate_pairs(similarity, tiles)
    for band, hashes in enumerate(np.ascontiguousarray(bands.T)):
        keep_mask = (band >= bucket_band[later]) | (hashes[later] != hashes[earlier])
        later = later[keep_mask]
        earlier = earlier[keep_mask]
    later, earlier = _filter_by_similarity_bound(similarity, tiles, later, earlier)
    order = np.argsort(later)
    rows = np.union1d(later, earlier)
    bounds = np.append(np.searchsorted(later[order], rows), len(later))
    partners = arrays.to_list_array(bounds, pa.array(nodes[earlier[order]]))
    candidates = tiles.select([*_TILE_KEY, "node", "component"]).take(rows)
    return candidates.append_column("partners", partners)


def _filter_by_similarity_bound(
    similarity: Similarity,
    tiles: pa.RecordBatch,
    later: np.ndarray,
    earlier: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    bits = sketches.as_matrix(tiles["full_sketch"], sketches.FULL_SKETCH_BITS)
    sizes = tiles["n_shingles"].to_numpy()
    is_candidate = np.zeros(len(later), bool)
    for start in range(0, len(later), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        left, right = later[chunk], earlier[chunk]
        is_candidate[chunk] = similarity.may_hold(
            bits[left], bits[right], sizes[left] + sizes[right]
        )
    return later[is_candidate], earlier[is_candidate]


def _verify_candidates(similarity: Similarity, tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Compare candidates' full shingle sets, using union-find to skip already connected pairs."""
    nodes, first_indices = np.unique(tiles["node"].to_numpy(), return_index=True)
    texts = tiles["text"].take(first_indices)
    shingle_sets = (
        s
        for chunk in arrays.chunk_by_bytes(texts)
        for s in similarity.shingle_sets(texts[chunk])
    )
    shingle_sets = dict(zip(nodes.tolist(), shingle_sets))
    components = dict(
        zip(nodes.tolist(), tiles["component"].take(first_indices).to_pylist())
    )
    parents = {}

    def find_root(node: int) -> int:
        component = components[node]
        while component in parents:
            parents[component] = component = parents.get(
                parents[component], parents[component]
            )
        return component

    for node, partners in zip(
        tiles["node"].to_pylist(), *arrays.numbers(tiles, "partners")
    ):
        for partner in partners.tolist():
            roots = {find_root(node), find_root(partner)}
            if len(roots) > 1 and similarity.holds(
                shingle_sets[node], shingle_sets[partner]
            ):
                parents[max(roots)] = min(roots)
    return pa.record_batch(
        {
            "high": pa.array(parents.keys(), pa.int64()),
            "low": pa.array(parents.values(), pa.int64()),
        }
    )
