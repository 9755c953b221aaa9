"""The reduction: code the table, search random blocks, intersect the iterations.

One run is: fit equal-width bins on all rows; for each iteration shuffle the
candidate attributes into blocks and pick one best subset per block; keep the
attributes picked in every iteration.  Runs, iterations and blocks are
grouping columns of a single plan (see ``operators.scoring``), so the
defaults of 5 runs x 10 iterations cost three aggregations over the data,
not one job per block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughspark.operators.bins import (
    N_ATTRS,
    Bins,
    GroupBins,
    attach_group_ranges,
    fit_bin_model,
)
from roughspark.operators.blocks import (
    block_reducts,
    intersect_reducts,
    layout_blocks,
    layout_rows,
    pick_reducts,
    union_reducts,
)
from roughspark.operators.scoring import Block


@dataclass
class Reduction:
    """The products of a reduction, all lazy DataFrames over one plan."""

    layout: DataFrame  # run, iteration, attr, block, pos
    blocks: list[Block]
    reducts: DataFrame  # [group..], run, iteration, block, mask, attrs, size, dependency
    picks: DataFrame  # [group..], run, iteration, block, attrs
    iteration_sets: DataFrame  # [group..], run, iteration, attr, block
    result: DataFrame  # [group..], run, attr
    bins: Bins | GroupBins
    candidates: list[int]


def candidate_ids(candidates, n_attrs: int = N_ATTRS) -> list[int]:
    """Validate candidate ids into a sorted, duplicate-free list.

    ``candidates`` is ``None`` (all attributes), an iterable of ints, or a
    DataFrame with an ``attr`` column (at most ``n_attrs`` distinct ids, so it
    is collected after a bounded ``distinct``).
    """
    if candidates is None:
        return list(range(n_attrs))
    if isinstance(candidates, DataFrame):
        rows = candidates.select(F.col("attr").cast("int")).distinct().limit(n_attrs + 1).collect()
        ids = [r[0] for r in rows]
    else:
        ids = [int(a) for a in candidates]
    bad = [a for a in ids if a is None or a < 0 or a >= n_attrs]
    if bad:
        raise ValueError(f"candidate ids outside 0..{n_attrs - 1}: {sorted(set(map(str, bad)))}")
    return sorted(set(ids))


def candidates_frame(spark, ids: list[int]) -> DataFrame:
    """A one-column ``attr`` DataFrame of the given ids."""
    if not ids:
        return spark.range(0).select(F.lit(0).alias("attr"))
    return spark.range(1).select(F.explode(F.array(*[F.lit(int(a)) for a in ids])).alias("attr"))


def reduce_attributes(
    table: DataFrame,
    *,
    candidates=None,
    block_size: int = 1,
    iterations: int = 10,
    buckets: int = 10,
    runs: int = 1,
    seed: int = 42,
    include_full_block: bool = False,
    n_attrs: int = N_ATTRS,
    bins: Bins | None = None,
    group_cols: list[str] | None = None,
    run_ids: list[int] | None = None,
) -> Reduction:
    """Reduce the attributes of a decision table (``features``, ``label``).

    ``group_cols`` runs an independent reduction per group (for example per
    station), with bins fitted on each group's rows only.  ``run_ids``
    computes only the listed runs (default ``0..runs-1``).  Returns every
    intermediate product; ``result`` holds one row per kept attribute.
    """
    for name, value in (("block_size", block_size), ("iterations", iterations), ("buckets", buckets), ("runs", runs)):
        if int(value) < 1:
            raise ValueError(f"{name} must be at least 1")
    spark = table.sparkSession
    G = list(group_cols or [])
    ids = candidate_ids(candidates, n_attrs)
    wanted = list(range(runs)) if run_ids is None else run_ids
    blocks = layout_blocks(ids, block_size, iterations, wanted, seed)
    layout = layout_rows(spark, blocks)
    searched = include_full_block or any(b.size > 1 for b in blocks)
    if not searched:
        # Only one-attribute blocks: nothing is scored, so no bins are needed.
        work, model = table, bins
    elif G:
        work = attach_group_ranges(table, G, n_attrs, ids)
        model = GroupBins(buckets, ids, n_attrs)
    else:
        work = table
        model = bins if bins is not None else fit_bin_model(table, buckets, n_attrs)
    reducts = block_reducts(work, model, blocks, include_full=include_full_block, group_cols=G)
    picks = pick_reducts(reducts, seed, G)
    sets = union_reducts(picks, G)
    result = intersect_reducts(sets, iterations, G)
    return Reduction(layout, blocks, reducts, picks, sets, result, model, ids)


def iteration_attrition(iteration_sets: DataFrame, iterations: int) -> DataFrame:
    """``k, attrs, size``: the intersection of the first ``k`` iteration sets of a run.

    An attribute is in the ``k``-th intersection when it was picked in each
    of iterations ``0..k-1``, i.e. when the length of its unbroken streak
    from iteration 0 is at least ``k``.
    """
    present = iteration_sets.select("attr", "iteration")
    streak = present.groupBy("attr").agg(
        F.array_sort(F.collect_list("iteration")).alias("its")
    ).select(
        "attr",
        F.aggregate(
            "its",
            F.lit(0),
            lambda acc, it: F.when(it == acc, acc + 1).otherwise(acc),
        ).alias("streak"),
    )
    ks = streak.sparkSession.range(1, iterations + 1).select(F.col("id").cast("int").alias("k"))
    members = streak.select("attr", F.explode(F.sequence(F.lit(1), F.col("streak"))).alias("k")).where(
        F.col("streak") >= 1
    )
    per_k = members.groupBy("k").agg(F.array_sort(F.collect_list("attr")).alias("attrs"))
    return (
        ks.join(per_k, "k", "left")
        .select(
            "k",
            F.coalesce(F.col("attrs"), F.array().cast("array<int>")).alias("attrs"),
        )
        .select("k", "attrs", F.size("attrs").alias("size"))
    )


def block_size_sweep(
    table: DataFrame,
    block_sizes: list[int],
    *,
    candidates=None,
    iterations: int = 10,
    buckets: int = 10,
    seed: int = 42,
    n_attrs: int = N_ATTRS,
    bins: Bins | None = None,
) -> DataFrame:
    """``block_size, attrs, size, dependency``: one reduction run per block size.

    All sizes share one scoring plan: the layout of block size ``s_z`` is laid
    out as for run 0 and tagged as run ``z``, so every size is searched by the
    same three aggregations.  The results (at most one id list per size) come
    to the driver, and their dependencies are computed in one more pass in
    which each row carries one class key per size.
    """
    from roughspark.operators.bins import code_array
    from roughspark.operators.blocks import layout_blocks
    from roughspark.operators.classes import _label

    sizes = [int(s) for s in block_sizes]
    if not sizes or min(sizes) < 1:
        raise ValueError("block sizes must be at least 1")
    spark = table.sparkSession
    ids = candidate_ids(candidates, n_attrs)
    model = bins if bins is not None else fit_bin_model(table, buckets, n_attrs)
    blocks = []
    for z, s in enumerate(sizes):
        for b in layout_blocks(ids, s, iterations, [0], seed):
            blocks.append(Block(z, b.iteration, b.block, b.attrs))
    reducts = block_reducts(table, model, blocks)
    sets = union_reducts(pick_reducts(reducts, seed))
    kept = intersect_reducts(sets, iterations).collect()
    results = {z: sorted(r["attr"] for r in kept if r["run"] == z) for z in range(len(sizes))}
    used = sorted({a for attrs in results.values() for a in attrs})
    rows = []
    if used:
        pos = {a: i for i, a in enumerate(used)}
        coded = code_array(table.select("features", _label(table)), model, used, keep=["label"])
        keyed = [
            F.struct(F.lit(z).alias("z"), F.array(*[F.col("codes")[pos[a]] for a in attrs]).alias("key"))
            for z, attrs in results.items()
            if attrs
        ]
        per_class = coded.select("label", F.inline(F.array(*keyed))).groupBy("z", "key").agg(
            F.count(F.lit(1)).alias("n"), F.min("label").alias("lmin"), F.max("label").alias("lmax")
        )
        deps = per_class.groupBy("z").agg(
            F.sum(F.when(F.col("lmin") == F.col("lmax"), F.col("n")).otherwise(F.lit(0))).alias("dependency")
        )
        found = {r["z"]: int(r["dependency"]) for r in deps.collect()}
    else:
        found = {}
    for z, s in enumerate(sizes):
        rows.append((s, results[z], len(results[z]), found.get(z, 0)))
    return spark.createDataFrame(rows, "block_size int, attrs array<int>, size int, dependency bigint")
