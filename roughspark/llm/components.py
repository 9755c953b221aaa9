"""Connected components of an edge table, by alternating star contractions.

Each round points the neighbours of a node at the smallest node among them
(first the larger neighbours, then the smaller ones).  Trees flatten to stars
in a number of rounds that grows with the logarithm of their depth.  A round
is one plan of hash aggregations and joins, written to the shared checkpoint
folder; nothing is collected but two numbers that tell whether it changed
anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughspark.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of ``edges(a, b)``; ``root`` is the smallest node it reaches.

    Rows with a null end or equal ends are no edges.  Nodes may be of any
    sortable type.  An empty edge table gives an empty result.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = reliable_checkpoint(links.distinct())
    seen = None
    while (state := _state(links)) != seen:
        seen = state
        links = reliable_checkpoint(_small_star(_large_star(links)))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.select("a", F.col("m").alias("b")).union(moved).distinct()
