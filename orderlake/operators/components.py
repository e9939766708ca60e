"""Connected components of a graph given as an edge table.

Alternates two rewrites of the edges, each of which keeps what is connected
connected: "large star" links every larger neighbour of a node to the node's
smallest neighbour, "small star" does so with the smaller neighbours. Edges end
as stars around each component's smallest id after a number of rounds that
grows with the logarithm of the graph, whatever the length of its paths.

A round is grouped minima (combined before the shuffle) and joins on node ids,
so a node with very many neighbours is split by adaptive execution instead of
being gathered. Each round is stored in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("smallest"))
    return (both.join(smallest, "node").where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.least("smallest", "node").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    moved = edges.join(smallest, "high").where(F.col("low") > F.col("smallest")).select("low", "smallest")
    return smallest.union(moved).toDF("high", "low").distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its smallest node id.

    ``edges`` has two columns of one orderable type, in either direction;
    repeated edges, self-loops and rows with a NULL end are harmless. A node
    that only has a self-loop, or no edge at all, is not returned.
    """
    one, two = (F.col(c) for c in edges.columns)
    edges = stored(edges.where(one != two).select(F.greatest(one, two).alias("high"), F.least(one, two).alias("low"))
                   .distinct(), "components")
    before, now = None, _signature(edges)
    while before != now:
        edges = stored(_small_star(_large_star(edges)), "components")
        before, now = now, _signature(edges)
    return edges.union(edges.select("low", "low").distinct()).toDF("node", "component")
