"""Search the best subsets of large blocks by size, smallest first.

Adding an attribute splits classes and never makes a consistent one
inconsistent, so a subset never decides fewer rows than its parts.  The best
score of a block is therefore known from its largest subsets alone.  The search
then goes through the subsets of one attribute, two attributes and so on, and
stops at the first size that reaches this score: its subsets with that score
are all the reducts.  Larger subsets are never scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roughspark.functions.codes import code_bits
from roughspark.operators.bins import Bins
from roughspark.operators.scoring import (
    BLOCK_COLS,
    Block,
    best_subsets,
    block_classes,
    labelled_rows,
    layout_frame,
    merge_subsets,
)
from roughspark.session import reliable_checkpoint

# Subsets that are scored together, sent to every executor as numbers.
SUBSETS = 1_000_000


def _bit(place) -> Column:
    """The number with only this bit set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def best_subsets_by_size(
    table: DataFrame,
    bins: Bins,
    blocks: list[Block],
    *,
    include_full: bool = False,
    group_cols: list[str] | None = None,
) -> DataFrame:
    """The same rows as ``best_subsets(score_blocks(...))``, for blocks of two attributes and more, up to 62."""
    G = list(group_cols or [])
    spark = table.sparkSession
    classes, words = block_classes(labelled_rows(table, "label", G), bins, blocks, include_full, G, whole_blocks=True)
    classes = reliable_checkpoint(classes.drop("mask"))
    layout = layout_frame(spark, blocks)
    sizes = layout.select("slot", F.size("attrs").alias("k"))
    full = _bit(F.col("k")) - 1

    def score(subsets: DataFrame) -> DataFrame:
        """``*G, slot, mask, dependency`` of ``subsets(slot, mask)``."""
        masked = classes.join(F.broadcast(subsets), "slot")
        merged = merge_subsets(masked, words, code_bits(bins.buckets), max(b.size for b in blocks), [*G, "slot"])
        decided = merged.select(*G, "slot", "mask", F.when(F.col("lmin") == F.col("lmax"), F.col("n")).otherwise(0).alias("dep"))
        if not G:  # subsets of a table without rows decide none
            decided = decided.union(subsets.select("slot", "mask", F.lit(0).cast("long")))
        return decided.groupBy(*G, "slot", "mask").agg(F.sum("dep").alias("dependency"))

    without_one = F.transform(F.sequence(F.lit(0), F.col("k") - 1), lambda p: full - _bit(p))
    largest = F.array(full) if include_full else without_one
    reach = score(sizes.select("slot", F.explode(largest).alias("mask")))
    target = reliable_checkpoint(reach.groupBy(*G, "slot").agg(F.max("dependency").alias("target")))

    # Subsets of the current size, each made from a smaller one by adding a later position.
    subsets = sizes.select("slot", "k", F.lit(0).cast("long").alias("mask"), F.lit(0).alias("next"))
    found, open_slots, size = None, list(range(len(blocks))), 0
    while open_slots:
        size += 1
        added = F.explode(F.sequence("next", F.col("k") - 1)).alias("p")
        grown = subsets.where(F.col("slot").isin(open_slots) & (F.col("next") < F.col("k"))).select("slot", "k", "mask", added)
        subsets = reliable_checkpoint(grown.select("slot", "k", (F.col("mask") + _bit(F.col("p"))).alias("mask"), (F.col("p") + 1).alias("next")))
        parts = -(-subsets.count() // SUBSETS)
        for part in range(parts):
            some = subsets.where(F.pmod(F.xxhash64("slot", "mask"), F.lit(parts)) == part).select("slot", "mask")
            reached = score(some).join(target, [*G, "slot"]).where("dependency = target").drop("target")
            reached = reliable_checkpoint(reached)
            found = reached if found is None else found.union(reached)
        missing = target.join(found, [*G, "slot"], "left_anti")
        open_slots = [r.slot for r in missing.select("slot").distinct().collect()]
    scored = found.join(F.broadcast(layout.drop("attrs")), "slot")
    return best_subsets(scored.select(*G, *BLOCK_COLS, "mask", F.bit_count("mask").cast("int").alias("size"), "dependency"), G)
