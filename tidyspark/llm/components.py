"""Connected components of a graph given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.storage import stored


def _to_smallest(edges: DataFrame, among: DataFrame) -> DataFrame:
    """Replace the second end of each edge (``a``, ``b``) by the smallest neighbour that ``among`` gives ``a``.

    The smallest neighbours are stored before the join, so that a node with very many edges can be
    split over tasks.
    """
    smallest = stored(among.groupBy("a").agg(F.min("b").alias("smallest")), "smallest-neighbours")
    return edges.join(smallest, "a").select("a", "b", F.least("a", "smallest").alias("smallest"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges`` (long ``a``, ``b``).

    Alternates two steps until nothing changes: link each node's larger neighbours to its smallest
    neighbour, then its smaller ones. The paths shrink to stars in a few passes. Loops, repeated
    pairs and either order of a pair are allowed; NULLs are not. No edges give no rows.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        larger = _to_smallest(both.where("b > a"), both).select(F.col("b").alias("a"), F.col("smallest").alias("b")).distinct()
        larger = stored(larger, "edges")
        linked = _to_smallest(larger, larger)
        ends = linked.select(F.col("b").alias("a"), F.col("smallest").alias("b")).union(linked.select("a", F.col("smallest").alias("b")))
        edges = stored(ends.where("a > b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(members.select(F.col("component").alias("node"), "component").distinct())
