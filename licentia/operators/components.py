"""Connected components of a graph, without emitting all pairs of a group.

Every round points each node at a smaller node of its neighbourhood, first
among its larger neighbours and then among its smaller ones ("large star" and
"small star", Kiveris et al., *Connected Components in MapReduce and Beyond*).
Paths shrink by a constant factor, so the number of rounds grows with the
logarithm of the longest chain, and the number of links never grows. The loop
ends when a round changes nothing.

Each star is an aggregate with map-side combining (the smallest neighbour) and
a shuffle join that hands it out, whose skewed partitions adaptive execution
can split. The links are checkpointed each round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licentia.sources.warehouse import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Label each node with the smallest node id of its component; nodes sharing a key are linked.

    ``nodes`` has a ``node`` column (every node, linked or not); ``edges``
    has (``node``, ``key``) rows. Returns (node, component).
    """
    edges = edges.select(F.col(node).alias("node"), F.col(key).alias("key"))
    first = edges.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    shared = first.where(F.col("first") < F.col("last")).select("key", "first")
    roots = link_components(edges.join(shared, "key").select("node", "first"))
    return (nodes.select(F.col(node).alias("node")).distinct().join(roots, "node", "left")
            .select(F.col("node").alias(node), F.coalesce("component", "node").alias("component")))


def link_components(links: DataFrame) -> DataFrame:
    """Components of the graph whose links are the rows of a two-column table.

    Returns (node, component) for every linked node but the smallest of each
    component, which names it and has no row of its own. Links with a NULL end and
    links of a node to itself say nothing and are ignored.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
             .distinct().checkpoint())
    before = None
    while (state := _state(links)) != before:
        before = state
        links = _small_star(_large_star(links)).checkpoint()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum of their hashes: equal only if the links are the same."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.join(least, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.where(F.col("u") != F.col("v")).union(least).distinct()
