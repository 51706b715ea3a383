"""Connected components of a distributed edge list by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.storage import stored


def _with_smallest(arcs: DataFrame) -> DataFrame:
    """Add `low`, the smallest of each node `u` and its neighbours `v`."""
    lowest = arcs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return arcs.join(lowest, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbourhood."""
    arcs = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_smallest(arcs).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    arcs = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    joined = _with_smallest(arcs)
    return joined.select(F.col("v").alias("u"), F.col("low").alias("v")).union(joined.select("u", F.col("low").alias("v")))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node is either linked to one smaller node or only to larger ones."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up")).union(edges.select("v", F.lit(0)))
    degrees = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.count("*").alias("all"))
    return degrees.where("ups > 1 or (ups = 1 and all > 1)").agg(F.count("*")).first()[0] == 0


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, root) for every node of an edge list, root being its component's smallest node.

    Each pass moves edges towards stars around the smallest nodes; the passes end when
    only such stars are left.  Edges with a null end or from a node to itself are ignored.  Every
    pass is written to the shared folder, so a lost executor costs one pass at most.
    """
    ends = edges.where(F.col(left) != F.col(right))
    current = stored(ends.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct(), "edges")
    while not _are_stars(current):
        current = stored(_small_star(_large_star(current)).where("u != v").distinct(), "edges")
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).union(current.select("v", "v").distinct())


def joined_components(roots: DataFrame, edges: DataFrame, left: str, right: str) -> DataFrame:
    """Update (node, root) rows of connected_components by further edges.

    Only the roots that the new edges link are searched again, not all earlier edges.
    """
    ends = edges.select(F.col(left).alias("node")).union(edges.select(right)).where("node is not null").distinct()
    known = stored(roots.union(ends.join(roots, "node", "left_anti").select("node", F.col("node").alias("root"))), "known")
    between = edges
    for end in (left, right):
        between = between.join(known.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end)
    moved = connected_components(between, f"{left}_root", f"{right}_root").select(F.col("node").alias("root"), F.col("root").alias("moved"))
    return known.join(moved, "root", "left").select("node", F.coalesce("moved", "root").alias("root"))
