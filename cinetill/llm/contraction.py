"""Connected components by iterative contraction, using joins and aggregations on an edge list.

In each iteration every node merges into the highest-degree node among itself and its neighbours.
Ties are broken by a reseeded hash, as in randomised contraction (Bögeholz, Brand and Todor, 2020).
A star of any size, the usual shape of redirects, collapses in one iteration; chains and cycles
shrink by about half. Neighbours are only aggregated or joined, so there is no limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize, supersede, temporary_results


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by one of its nodes.

    ``links`` is an edge list with two columns of the same type. Edge direction, duplicate edges
    and edges with a null endpoint are ignored.
    """
    with temporary_results(links.sparkSession) as keep_result:
        links, leader_maps = materialize(_symmetrize_edges(links)), []
        while not links.isEmpty():
            leader_maps.append(materialize(_leaders(links, seed=len(leader_maps))))
            links = supersede(_contract_edges(links, leader_maps[-1]), links)

        # No edges remain, so start from an empty table and compose the mappings in reverse order.
        components = links
        for leaders in reversed(leader_maps):
            components = lookup_join(
                leaders, components.toDF("leader", "later"), "leader", "left"
            )
            components = components.select("node", F.coalesce("later", "leader"))
        return keep_result(components.toDF("node", "component"))


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    both_directions = (
        "inline(array(struct(a as node, b as other), struct(b as node, a as other)))"
    )
    return links.toDF("a", "b").filter("a != b").selectExpr(both_directions).distinct()


def _leaders(links: DataFrame, seed: int) -> DataFrame:
    priority = F.struct(F.count("*"), F.xxhash64(F.lit(seed), "node"), "node").alias(
        "standing"
    )
    node_priorities = links.groupBy("node").agg(priority)
    neighbour_priorities = lookup_join(links, node_priorities, "node").select(
        "other", "standing"
    )
    return (
        node_priorities.union(neighbour_priorities)
        .groupBy("node")
        .agg(F.max("standing")["node"].alias("leader"))
    )


def _contract_edges(links: DataFrame, leaders: DataFrame) -> DataFrame:
    with_src_leader = lookup_join(
        links.filter("node < other"), leaders.toDF("node", "a"), "node"
    )
    return _symmetrize_edges(
        lookup_join(with_src_leader, leaders.toDF("other", "b"), "other").select(
            "a", "b"
        )
    )
