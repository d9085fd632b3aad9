"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node of the undirected
    ``edges`` (``a``, ``b``: long).

    Every round links each node's larger neighbours to its smallest one, then its smaller ones
    (the alternating-star algorithm), which needs a number of rounds logarithmic in the
    graph's size. Only sums over the edges reach the driver. Nodes with very many neighbours
    meet only a one-row-per-node table, so their rows can be split over tasks.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = cut_lineage(edges)
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = (both.join(_smallest_neighbour(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        large = cut_lineage(large)
        least = _smallest_neighbour(large)
        small = (large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).distinct())
        edges = cut_lineage(small)
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if state == seen:
            break
        seen = state
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
