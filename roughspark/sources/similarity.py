"""Neighbour lists of attribute similarities, cleaned into an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughspark.operators.joins import skew_safe_join

# Largest number of feature spaces broadcast to every task.
MAX_BROADCAST_SPACES = 1_000_000


def similarity_edges(lists: DataFrame, spaces: DataFrame) -> DataFrame:
    """``space_id, i, j, cosine`` with ``i < j``: one row per listed pair.

    A listing counts when ``i != j``, both ids lie in ``0..n_attrs-1`` of the
    space and the cosine is a number (not NaN, not null).  A pair listed
    several times, in either direction, keeps its largest cosine, so repeated
    rows and symmetric lists give the same edges.
    """
    listed = lists.select(
        "space_id", "i", F.explode("neighbours").alias("nb")
    ).select("space_id", "i", F.col("nb.j").alias("j"), F.col("nb.cosine").alias("cosine"))
    listed = listed.where(
        F.col("j").isNotNull()
        & (F.col("i") != F.col("j"))
        & F.col("cosine").isNotNull()
        & ~F.isnan("cosine")
    )
    # One space may hold most listings: weigh spaces by their listings so a
    # shuffle join (beyond the broadcast bound) splits the large ones.
    weights = listed.groupBy("space_id").agg(F.count(F.lit(1)).alias("_n"))
    sized_spaces = spaces.select("space_id", "n_attrs").join(weights, "space_id")
    sized = skew_safe_join(
        listed, sized_spaces, ["space_id"], "_n", F.xxhash64("i", "j"), MAX_BROADCAST_SPACES
    )
    in_range = (
        (F.col("i") >= 0) & (F.col("i") < F.col("n_attrs")) & (F.col("j") >= 0) & (F.col("j") < F.col("n_attrs"))
    )
    return (
        sized.where(in_range)
        .select(
            "space_id",
            F.least("i", "j").alias("i"),
            F.greatest("i", "j").alias("j"),
            "cosine",
        )
        .groupBy("space_id", "i", "j")
        .agg(F.max("cosine").alias("cosine"))
    )
