"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _linked_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links the neighbours of each node to the least node among them and itself: those
    above the node (``larger_only``), or the node and those below."""
    if larger_only:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = edges.join(least, "a")
    if larger_only:
        pairs = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        pairs = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return pairs.where("a <> b").distinct()


def components(edges: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and the least node it is connected with, ``component``, for every node that
    has an edge ``a``-``b`` to another.

    Edges are rewired to ever smaller nodes until each component is a star. A node of any
    degree is combined before it is shuffled, and rounds grow with the logarithm of the
    longest path. ``stored`` writes a table and reads it back; each round is such a table, so
    a lost executor costs one round.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.distinct())
    before = None
    while True:
        edges = stored(_linked_to_least(_linked_to_least(edges, True), False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
