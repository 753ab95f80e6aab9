"""Connected components by alternating large-star and small-star steps.

The graph is a table of links. A large-star step points the larger neighbours of every node
at the least node of its neighbourhood; a small-star step does the same for the smaller
neighbours. Alternating them settles, in a number of rounds that grows with the logarithm of
the graph's size, on one star per component: every node linked to its component's least node.
Long chains take few rounds, because whole neighbourhoods move at once.

Each step is a grouped minimum, which combines rows before they are shuffled, and a join by
node, which adaptive execution splits where a node has very many neighbours. No pairs of
neighbours are ever built. Every round is checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.session import reliable_checkpoint


def star_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of a link with another node: ``component`` is the
    least node reachable. Links with a null end or between a node and itself are ignored."""
    edges = reliable_checkpoint(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("component")).distinct())
    state = _fingerprint(edges)
    while True:
        edges = reliable_checkpoint(_small_star(_large_star(edges)))
        settled = _fingerprint(edges)
        if settled == state:
            break
        state = settled
    roots = edges.select(F.col("component").alias("node"), "component").distinct()
    return edges.unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Two tables of distinct links with the same fingerprint are the same."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component")),
                           F.bit_xor(F.xxhash64("component", "node"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.min("component").alias("_least"))
    least = least.select(F.col("node").alias("_centre"), F.least("_least", "node").alias("_least"))
    # In a link, the node is the larger neighbour of its component end.
    return (edges.join(least, F.col("component") == F.col("_centre"))
            .select("node", F.col("_least").alias("component")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("component").alias("_least"))
    moved = (edges.join(least.withColumnRenamed("node", "_centre"), F.col("node") == F.col("_centre"))
             .where(F.col("component") != F.col("_least"))
             .select(F.col("component").alias("node"), F.col("_least").alias("component")))
    return moved.unionByName(least.withColumnRenamed("_least", "component")).distinct()


def connected_components(nodes: DataFrame, links: DataFrame, node: str, via: str) -> DataFrame:
    """(node, component, size): ``component`` is the least node id (by code point) of the
    node's component; nodes without links are their own component of size 1.

    ``links`` holds (node, via) pairs; two nodes are linked when they share a ``via``.
    """
    pairs = links.where(F.col(node).isNotNull() & F.col(via).isNotNull()).select(node, via).distinct()
    # Sharing a via links a node with the least node of that via, which is enough.
    least = pairs.groupBy(via).agg(F.min(node).alias("_least"))
    found = star_components(pairs.join(least, via), node, "_least")
    labels = nodes.select(node).distinct().join(found.withColumnRenamed("node", node), node, "left").select(
        node, F.coalesce("component", node).alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(node, "component", "size")
