"""Block layouts and per-block reduct search.

The candidate attributes are shuffled (a seeded order, per run and
iteration) and cut into consecutive blocks of ``block_size``; the last block
holds the remainder.  Each block is searched in isolation: a one-attribute
block is kept as it is, a larger block keeps its best proper subsets (highest
dependency, then fewest attributes), and one of the tied subsets is picked at
random.  An iteration's attribute set is the union of its picks; a run keeps
the attributes chosen in every iteration.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roughspark.functions.hashing import order_key
from roughspark.operators.bins import Bins, code_array
from roughspark.operators.scoring import (
    BLOCK_COLS,
    Block,
    best_subsets,
    layout_frame,
    pick_one,
    score_blocks,
    with_attrs,
)
from roughspark.operators.search import best_subsets_by_size

# Blocks of at most this many attributes have all their subsets scored in one plan.
SCORED_WHOLE = 10


def _check_counts(**counts: int) -> None:
    for name, value in counts.items():
        if int(value) < 1:
            raise ValueError(f"{name} must be at least 1")


def assign_blocks(
    candidates: DataFrame,
    block_size: int,
    iterations: int = 10,
    runs: int = 1,
    seed: int = 42,
    run_ids: list[int] | None = None,
) -> DataFrame:
    """``run, iteration, attr, block, pos``: a seeded shuffle cut into blocks.

    ``candidates`` has a column ``attr``; repeated ids count once.  The order
    within a (run, iteration) is ascending ``md5('block:seed:run:iteration:attr')``,
    so a run's layout depends only on its number: ``run_ids`` (default
    ``0..runs-1``) can recompute any subset of runs.  The window runs per
    (run, iteration) over at most the candidate count.
    """
    _check_counts(block_size=block_size, iterations=iterations, runs=runs)
    ids = candidates.select(F.col("attr").cast("int").alias("attr")).distinct()
    wanted = list(range(runs)) if run_ids is None else sorted({int(r) for r in run_ids})
    if not wanted:
        raise ValueError("no runs to lay out")
    expanded = ids.select(
        F.explode(F.array(*[F.lit(r) for r in wanted])).alias("run"),
        "attr",
    ).select(
        "run",
        F.explode(F.sequence(F.lit(0), F.lit(iterations - 1))).alias("iteration"),
        "attr",
    )
    w = Window.partitionBy("run", "iteration").orderBy(order_key("block", seed, "run", "iteration", "attr"))
    ranked = expanded.withColumn("_r", F.row_number().over(w) - 1)
    return ranked.select(
        "run",
        "iteration",
        "attr",
        F.floor(F.col("_r") / F.lit(block_size)).cast("int").alias("block"),
        (F.col("_r") % F.lit(block_size)).cast("int").alias("pos"),
    )


def layout_blocks(
    candidates: list[int],
    block_size: int,
    iterations: int = 10,
    run_ids: list[int] | None = None,
    seed: int = 42,
) -> list[Block]:
    """The same layout as ``assign_blocks``, computed from the parameters alone.

    A layout depends only on the candidate ids, the block size, the run and
    iteration numbers and the seed, never on the data, so the reduction
    builds it directly instead of running Spark jobs for a few hundred ids.
    """
    _check_counts(block_size=block_size, iterations=iterations)
    runs = [0] if run_ids is None else sorted({int(r) for r in run_ids})
    ids = sorted({int(a) for a in candidates})
    blocks = []
    for run in runs:
        for it in range(iterations):
            order = sorted(ids, key=lambda a: hashlib.md5(f"block:{seed}:{run}:{it}:{a}".encode()).hexdigest())
            for start in range(0, len(order), block_size):
                blocks.append(Block(run, it, start // block_size, tuple(order[start : start + block_size])))
    return blocks


def layout_rows(spark: SparkSession, blocks: list[Block]) -> DataFrame:
    """``run, iteration, attr, block, pos`` of a list of blocks."""
    return layout_frame(spark, blocks).select(
        *BLOCK_COLS, F.posexplode("attrs").alias("pos", "attr")
    ).select("run", "iteration", "attr", "block", "pos")


def collect_layout(layout: DataFrame) -> list[Block]:
    """Bring a layout (``run, iteration, attr, block, pos``) to the driver as blocks.

    A layout has ``runs x iterations x candidates`` entries, a size set by the
    job parameters and not by the data.
    """
    grouped = layout.groupBy("run", "iteration", "block").agg(
        F.sort_array(F.collect_list(F.struct("pos", "attr"))).alias("members")
    )
    blocks = [
        Block(r["run"], r["iteration"], r["block"], tuple(m["attr"] for m in r["members"])) for r in grouped.collect()
    ]
    return sorted(blocks, key=lambda b: (b.run, b.iteration, b.block))


def blocks_from_lists(layout: list[list[int]], run: int = 0, iteration: int = 0) -> list[Block]:
    """Blocks numbered ``0..`` in list order from explicit attribute lists."""
    seen: set[int] = set()
    out = []
    for i, attrs in enumerate(layout):
        if not attrs:
            raise ValueError("a block needs at least one attribute")
        if seen.intersection(attrs) or len(set(attrs)) != len(attrs):
            raise ValueError("blocks must be disjoint")
        seen.update(attrs)
        out.append(Block(run, iteration, i, tuple(int(a) for a in attrs)))
    return out


def consecutive_blocks(ids: list[int], block_size: int) -> list[Block]:
    """Cut ``ids`` in the given order into blocks of ``block_size``."""
    _check_counts(block_size=block_size)
    return [
        Block(0, 0, i // block_size, tuple(ids[i : i + block_size]))
        for i in range(0, len(ids), block_size)
    ]


def project_blocks(table: DataFrame, bins: Bins, blocks: list[Block]) -> DataFrame:
    """``obs_id, block, key, label``: each row's codes on every block, in block order."""
    needed = sorted({a for b in blocks for a in b.attrs})
    pos = {a: i for i, a in enumerate(needed)}
    coded = code_array(table, bins, needed, keep=["obs_id", "label"])
    structs = [
        F.struct(
            F.lit(b.block).alias("block"),
            F.array(*[F.col("codes")[pos[a]] for a in b.attrs]).alias("key"),
        )
        for b in blocks
    ]
    return coded.select("obs_id", F.inline(F.array(*structs)), "label")


def enumerate_subsets(spark: SparkSession, blocks: list[Block], include_full: bool = False) -> DataFrame:
    """``block, mask, attrs, size``: the non-empty proper subsets of each block.

    ``attrs`` lists the ids in block order; bit ``p`` of ``mask`` selects
    position ``p``.  A one-attribute block gives no rows.
    """
    layout = layout_frame(spark, blocks)
    top = F.pow(F.lit(2), F.size("attrs")).cast("long") - F.lit(1 if include_full else 2)
    subsets = layout.where(top >= 1).select(
        *BLOCK_COLS, "attrs", F.explode(F.sequence(F.lit(1).cast("long"), top)).alias("mask")
    )
    return subsets.select(
        "block",
        "mask",
        F.filter("attrs", lambda _x, i: F.getbit(F.col("mask"), i) == 1).alias("attrs"),
        F.bit_count("mask").cast("int").alias("size"),
    )


def _single_blocks(blocks: list[Block]) -> list[Block]:
    return [b for b in blocks if b.size == 1]


def block_reducts(
    table: DataFrame,
    bins: Bins,
    blocks: list[Block],
    *,
    include_full: bool = False,
    group_cols: list[str] | None = None,
) -> DataFrame:
    """``[group..], run, iteration, block, mask, attrs, size, dependency``: all reducts of every block.

    A one-attribute block is its own reduct, unscored (``dependency`` null).
    Blocks of more than ``SCORED_WHOLE`` attributes are searched by subset
    size, so that most of their subsets are never scored.
    """
    G = list(group_cols or [])
    wide = [b for b in blocks if b.size > SCORED_WHOLE]
    scored = score_blocks(table, bins, [b for b in blocks if b.size <= SCORED_WHOLE], include_full=include_full, group_cols=G)
    best = best_subsets(scored, G)
    if wide:
        best = best.union(best_subsets_by_size(table, bins, wide, include_full=include_full, group_cols=G))
    best = with_attrs(best, blocks)
    singles = _single_blocks(blocks) if not include_full else []
    if not singles:
        return best
    return best.unionByName(_single_rows(table, singles, G))


def _single_rows(table: DataFrame, singles: list[Block], group_cols: list[str]) -> DataFrame:
    """Rows for one-attribute blocks, once per group present in ``table``."""
    spark = table.sparkSession
    layout = layout_frame(spark, singles)
    if group_cols:
        groups = table.select(*group_cols).distinct()
        slots = F.explode(F.sequence(F.lit(0), F.lit(len(singles) - 1))).alias("slot")
        layout = groups.select(*group_cols, slots).join(F.broadcast(layout), "slot")
    return layout.select(
        *group_cols,
        *BLOCK_COLS,
        F.lit(1).cast("long").alias("mask"),
        F.col("attrs"),
        F.lit(1).alias("size"),
        F.lit(None).cast("long").alias("dependency"),
    )


def pick_reducts(
    reducts: DataFrame, seed: int = 42, group_cols: list[str] | None = None
) -> DataFrame:
    """``[group..], run, iteration, block, attrs``: one reduct per block, ties broken at random.

    One aggregation per block keeps the tied reduct with the smallest
    ``md5('pick:seed[:group values]:run:iteration:block:mask')``.
    """
    G = list(group_cols or [])
    return pick_one(reducts, seed, G).select(*G, *BLOCK_COLS, "attrs")


def union_reducts(picks: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """``[group..], run, iteration, attr, block``: the iteration's attribute set."""
    G = list(group_cols or [])
    return picks.select(*G, "run", "iteration", F.explode("attrs").alias("attr"), "block")


def intersect_reducts(
    iteration_sets: DataFrame, iterations: int, group_cols: list[str] | None = None
) -> DataFrame:
    """``[group..], run, attr``: attributes present in all ``iterations`` sets of a run.

    Blocks are disjoint, so an attribute appears at most once per iteration
    and a plain count of its iterations decides membership.
    """
    G = list(group_cols or [])
    return (
        iteration_sets.groupBy(*G, "run", "attr")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == iterations)
        .select(*G, "run", "attr")
    )
