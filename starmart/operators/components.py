"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import saved


EDGES_PER_FILE = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns A, B) with its component's smallest node.

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour to its larger ones, then to its smaller ones.  The edges turn
    into stars around the smallest nodes, in a number of rounds that grows
    with the logarithm of a chain's length.  Every step combines before its
    shuffle, so a node with very many neighbours is no bottleneck.

    Returns NODE and COMPONENT, one row per node that occurs in an edge.
    """
    nodes = edges.select(F.col("A").alias("NODE")).union(edges.select("B")).distinct()
    # A points to a larger node, B to a smaller one.
    current = saved(
        edges.where("A <> B").select(F.greatest("A", "B").alias("A"), F.least("A", "B").alias("B")).distinct(),
        "components")
    before, now = None, _fingerprint(current)
    while before != now:
        # There are never more edges than at first: few edges need few files.
        files = 1 + now[0] // EDGES_PER_FILE
        current = saved(_small_star(_large_star(current)).coalesce(files), "components")
        before, now = now, _fingerprint(current)
    return (nodes.join(current.select(F.col("A").alias("NODE"), "B"), "NODE", "left")
            .select("NODE", F.coalesce("B", "NODE").alias("COMPONENT")))


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("A", "B").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest one (or itself)."""
    smallest = edges.groupBy("A").agg(F.min("B").alias("M")).withColumnRenamed("A", "B")
    return (edges.join(smallest, "B", "left")
            .select("A", F.coalesce("M", "B").alias("B")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("A").agg(F.min("B").alias("M"))
    hung = edges.join(smallest, "A").where("B <> M").select(F.col("B").alias("A"), F.col("M").alias("B"))
    return smallest.select("A", F.col("M").alias("B")).union(hung).distinct()
