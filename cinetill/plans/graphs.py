"""Connected components and shortest distances, computed by iterative joins over edge tables.

Neighbours are only aggregated or joined, never collected into lists, so a node may have any
degree. Each iteration is materialized and replaces the previous one, which truncates lineage and
bounds the cost of losing an executor.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.plans.joins import lookup_join, union_all
from cinetill.plans.lineage import (
    delete_materialized,
    materialize,
    repartition_like,
    supersede,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the lowest node of its component; roots get no row."""
    return contract_to_stars(_contract_per_batch(edges).distinct()).toDF("node", "root")


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite edges until each connects a node directly to the lowest node of its component.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. Alternating large-star and
    small-star steps (Kiveris et al., 2014) roughly halve path lengths in each iteration.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = supersede(
            repartition_like(_small_star(_large_star(edges)), edges), edges
        )
    return edges


def compute_shortest_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` to each ``item`` reachable from the items in ``sources``.

    ``memberships`` are distinct ``(group, item)`` rows, and items in one group are one hop apart.
    The breadth-first search alternates between items and groups, which avoids a self-join of group
    members, and each iteration drops the groups it has visited.
    """
    unvisited = memberships.select("group", "item")
    frontier = materialize(sources.select("item"))
    levels = []
    while not frontier.isEmpty():
        levels.append(frontier.withColumn("distance", F.lit(len(levels))))
        visited_groups = (
            lookup_join(unvisited, frontier, "item", "left_semi")
            .select("group")
            .distinct()
        )
        neighbours = (
            lookup_join(unvisited, visited_groups, "group", "left_semi")
            .select("item")
            .distinct()
        )
        frontier = materialize(neighbours.join(frontier, "item", "left_anti"))
        unvisited = supersede(
            lookup_join(unvisited, visited_groups, "group", "left_anti"), unvisited
        )
    delete_materialized(unvisited)
    return union_all(levels or [frontier.withColumn("distance", F.lit(0))])


def _contract_per_batch(edges: DataFrame) -> DataFrame:
    """Replace the edges of each Arrow batch with stars that connect the same nodes.

    Like a partial aggregate, this leaves fewer edges and shorter paths for the shuffles.
    """

    def contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, endpoints = np.unique(
                np.concatenate(batch.columns), return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(nodes))
            while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while (root[root] != root).any():
                    root = root[root]
                endpoints = root[endpoints]
            is_non_root = nodes[root] < nodes
            yield pa.record_batch(
                {"high": nodes[is_non_root], "low": nodes[root[is_non_root]]}
            )

    endpoints = edges.select(F.col("high").cast("long"), F.col("low").cast("long"))
    return endpoints.mapInArrow(contract_batches, "high long, low long")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    joined = lookup_join(edges, min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, min_neighbours, "high")
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter("is_high = 1 and links > 1").isEmpty()
