"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import saved


def _towards_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them.

    ``both_ways``: a node's larger neighbours move to its least neighbour;
    otherwise the node and its smaller neighbours do. Taking turns, the two
    steps keep components whole and end in stars.
    """
    if both_ways:
        seen = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    else:
        seen = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = seen.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = seen.join(least, "u")
    if both_ways:
        out = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).unionAll(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return out.where("a != b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected edges (a, b): the least node of its component.

    Each turn is checkpointed, so lineage stays short and lost executors cost
    one turn at most. Nodes without edges are absent.
    """
    edges = saved(edges.where("a != b").distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        edges = saved(_towards_least(_towards_least(edges, True), False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
