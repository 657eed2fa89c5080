"""Connected components of a graph given as a table of edges.

Every round links each node's larger neighbours, then its smaller ones, to
the smallest node it knows ("large star" and "small star", Kiveris et al.,
Connected Components in MapReduce and Beyond, 2014).  The number of rounds
grows with the logarithm of the longest chain.  Minima are combined before
the shuffle, so a node with very many neighbours is not gathered into one
task.  The edges are written to the shared work folder after each round:
the plan stays small and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plansight.session import Scratch, materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge to another one.

    ``edges`` has two columns of one orderable type; direction, repeats and
    edges from a node to itself do not matter, rows with a null are left
    out.  ``component`` is the smallest node reachable.
    """
    spark = edges.sparkSession
    with Scratch(spark, "components") as scratch:
        now = scratch.table(edges.toDF("a", "b").where("a <> b"))
        before = None
        while (mark := _fingerprint(now)) != before:
            before = mark
            wide = scratch.table(_large_star(now))
            after = scratch.table(_small_star(wide))
            scratch.drop(now)
            scratch.drop(wide)
            now = after
        # Every node now points straight at the smallest of its component.
        labels = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        labels = labels.union(labels.select("component", "component").distinct())
        return materialize(labels, "components")


def bipartite_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): component is the smallest node id reachable.

    ``nodes`` has a ``node`` column; ``edges`` has (node, via): nodes that
    share a ``via`` value are linked.  A node without edges is a component
    of its own.
    """
    # Nodes sort before the values that link them, so a component's smallest
    # member is always a node.
    member = F.struct(F.lit(0).alias("side"), F.col("node").alias("value"))
    link = F.struct(F.lit(1).alias("side"), F.col("via").alias("value"))
    found = components(edges.where("node IS NOT NULL AND via IS NOT NULL").select(member, link))
    found = found.where("node.side = 0").select(
        F.col("node.value").alias("node"), F.col("component.value").alias("component"))
    return nodes.select("node").distinct().join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
