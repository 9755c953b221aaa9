"""Greedy star groups of similar attributes, and the candidates they leave.

Groups are defined by a sweep over attribute ids in ascending order: an
attribute not yet claimed claims every unclaimed attribute it shares an edge
with; if it claimed any, it leads a group of itself and those.  Claimed
attributes claim nothing, so groups are stars, not connected components.

An attribute leads (is *active*) exactly when no smaller active attribute is
its neighbour: the active set is the lexicographically first maximal
independent set.  It is found in parallel rounds (as in Blelloch, Fineman and
Shun, SPAA 2012): undecided attributes with no smaller undecided neighbour
become active; they and their neighbours are decided; repeat.  Each round is
a few joins over the remaining edges.  These and the attributes claimed so far
are checkpointed together to the shared checkpoint folder, so lineage stays
short and a lost executor only repeats the current round.  A long chain of
attributes would need a round for every other link, so once few edges remain
one task sweeps them in order.  Only then is every other attribute given to its
smallest active neighbour, its claimer in the sweep.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roughspark.functions.hashing import order_key
from roughspark.session import reliable_checkpoint

SPACE = "space_id"
# Edges that one task sweeps at most.
SWEPT = 500_000


def threshold_edges(edges: DataFrame, threshold: float, space: str = SPACE) -> DataFrame:
    """``space, i, j`` with ``i < j`` for pairs whose cosine reaches ``threshold``."""
    c = F.col("cosine")
    return (
        edges.where(c.isNotNull() & ~F.isnan(c) & (c >= F.lit(float(threshold))))
        .select(space, F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"))
        .where(F.col("i") != F.col("j"))
        .distinct()
    )


def leaders(adjacent: DataFrame, space: str = SPACE) -> DataFrame:
    """``space, v``: the active attributes (greedy maximal independent set in id order).

    The state between rounds is one table: the remaining edges, whose ends
    are both undecided, and the claimed attributes, as rows without ``j``.  In
    a round, an attribute on a remaining edge with no smaller neighbour there
    becomes active, and its remaining neighbours are claimed; edges touching
    either are dropped.  An attribute is active exactly when it is never
    claimed (attributes left without edges are active too).
    """
    edges = adjacent.select(space, "i", "j")
    state = edges
    while (n := (live := state.where("j is not null")).count()) > SWEPT:
        ends = live.select(space, F.explode(F.array("i", "j")).alias("i"))
        blocked = live.select(space, F.col("j").alias("i"))
        new = ends.join(blocked, [space, "i"], "left_anti").distinct()
        claimed = live.join(new, [space, "i"]).select(space, F.col("j").alias("i")).distinct()
        decided = new.union(claimed)
        left = live.join(decided, [space, "i"], "left_anti").join(decided.withColumnRenamed("i", "j"), [space, "j"], "left_anti")
        none = F.lit(None).cast("int").alias("j")
        state = reliable_checkpoint(
            left.select(space, "i", "j").union(claimed.select(space, "i", none)).union(state.where("j is null"))
        )
    claimed = state.where("j is null").select(space, F.col("i").alias("v"))
    if n:
        kinds = T.StructType([T.StructField(c, edges.schema[i].dataType) for c, i in ((space, space), ("v", "j"))])
        claimed = claimed.union(live.repartition(1).sortWithinPartitions(space, "i").mapInArrow(_sweep(), kinds))
    nodes = edges.select(space, F.explode(F.array("i", "j")).alias("v")).distinct()
    return nodes.join(claimed, [space, "v"], "left_anti")


def _sweep():
    """A task that returns the claimed ends of edges, which arrive in the order of their smaller end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        claimed: dict[tuple, None] = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            for space, i, j in zip(*(c.to_pylist() for c in batch.columns)):
                if (space, i) not in claimed:
                    claimed[space, j] = None
        if claimed:
            columns = [pa.array(c, schema.field(at).type) for c, at in zip(zip(*claimed), (0, 2))]
            yield pa.RecordBatch.from_arrays(columns, [schema.names[0], "v"])

    return run


def star_groups(adjacent: DataFrame, space: str = SPACE) -> DataFrame:
    """``space, attr, leader`` for every grouped attribute (a leader is its own leader).

    ``adjacent`` holds the edges ``space, i, j`` with ``i < j``; it is
    materialized once in the checkpoint folder and shared by all steps.
    """
    adjacent = reliable_checkpoint(adjacent.select(space, "i", "j"))
    active = leaders(adjacent, space)
    members = (
        adjacent.join(active.withColumnRenamed("v", "i"), [space, "i"])
        .join(active.withColumnRenamed("v", "j"), [space, "j"], "left_anti")
        .groupBy(space, "j")
        .agg(F.min("i").alias("leader"))
        .select(space, F.col("j").alias("attr"), "leader")
    )
    heads = members.select(space, F.col("leader").alias("attr"), "leader").distinct()
    return members.unionByName(heads)


def group_candidates(
    groups: DataFrame, universe: DataFrame, seed: int = 42, space: str | None = SPACE
) -> DataFrame:
    """``[space], attr``: every ungrouped attribute plus one random member per group.

    ``universe`` lists all attributes (``[space], attr``).  The member is the
    one with the smallest ``md5('rep:seed[:space]:attr')``.
    """
    keys = [space] if space else []
    ok = order_key("rep", seed, *keys, "attr")
    reps = groups.groupBy(*keys, "leader").agg(F.min_by("attr", ok).alias("attr")).select(*keys, "attr")
    ungrouped = universe.join(groups.select(*keys, "attr"), keys + ["attr"], "left_anti")
    return ungrouped.select(*keys, "attr").unionByName(reps)


def space_attributes(spaces: DataFrame) -> DataFrame:
    """``space_id, attr`` for ``attr`` in ``0..n_attrs-1`` of every space."""
    return spaces.select(
        SPACE, F.explode(F.sequence(F.lit(0), F.col("n_attrs") - 1)).alias("attr")
    ).where(F.col("attr") >= 0)


def group_summary(groups: DataFrame, spaces: DataFrame) -> DataFrame:
    """Per space: ``n_attrs, groups, grouped, largest, candidates``."""
    sizes = groups.groupBy(SPACE, "leader").agg(F.count(F.lit(1)).alias("size"))
    per_space = sizes.groupBy(SPACE).agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("size").alias("grouped"),
        F.max("size").alias("largest"),
    )
    out = spaces.select(SPACE, "n_attrs").join(per_space, SPACE, "left")
    return out.select(
        SPACE,
        "n_attrs",
        F.coalesce("groups", F.lit(0)).cast("int").alias("groups"),
        F.coalesce("grouped", F.lit(0)).cast("int").alias("grouped"),
        F.coalesce("largest", F.lit(0)).cast("int").alias("largest"),
    ).withColumn("candidates", (F.col("n_attrs") - F.col("grouped") + F.col("groups")).cast("int"))


def cross_group_edges(edges: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Edges at or above ``threshold`` whose ends lie in different groups.

    An ungrouped attribute is its own group and leads itself.
    """
    c = F.col("cosine")
    strong = edges.where(c.isNotNull() & ~F.isnan(c) & (c >= F.lit(float(threshold))))
    gi = groups.select(SPACE, F.col("attr").alias("i"), F.col("leader").alias("gi"))
    gj = groups.select(SPACE, F.col("attr").alias("j"), F.col("leader").alias("gj"))
    joined = strong.join(gi, [SPACE, "i"], "left").join(gj, [SPACE, "j"], "left")
    li = F.coalesce("gi", "i")
    lj = F.coalesce("gj", "j")
    return joined.where(li != lj).select(
        SPACE, "i", "j", "cosine", li.alias("leader_i"), lj.alias("leader_j")
    )
