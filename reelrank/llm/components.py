"""Connected components of an edge table by alternating star contraction.

Every round points the neighbours of each node at the smallest node among
them, first for larger neighbours, then for smaller ones, until each component
is a star around its smallest node. The number of rounds grows with the
logarithm of a component's size, a node's minimum is aggregated before the
shuffle, and the rest is an equi-join whose hot nodes Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``-``b``.

    Edges may repeat, point either way or loop; those with a null end are
    ignored. A node whose only edge is a loop has no row. No edges give no rows.
    """
    links = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while (now := _signature(links)) != before:
        before = now
        links = saved(_to_smaller(_to_larger(links)), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _signature(links: DataFrame) -> tuple:
    """Number and hash sum of the edges: equal for equal edge sets."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()
