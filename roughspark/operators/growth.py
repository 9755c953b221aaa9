"""Attribute sets grown greedily by dependency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughspark.functions.codes import code_bits, pack_words
from roughspark.operators.bins import Bins, code_array
from roughspark.operators.classes import MAX_BROADCAST_CLASSES, _attrs, _label
from roughspark.operators.joins import skew_safe_join
from roughspark.session import reliable_checkpoint, spread


def dependency_growth(table: DataFrame, bins: Bins, attrs) -> DataFrame:
    """``step, attr, dependency, share``: the best attribute to add, one at a time.

    Starts with no attribute and adds the one that gives the highest
    dependency (the smallest id if tied) until the set decides as many rows
    as all of ``attrs`` do.  The table is read once and reduced to its classes
    on ``attrs``.  Each step splits the blocks that the chosen attributes have
    made so far: a block and one more code are the whole grouping key.  Blocks
    with one label stay decided however they are split, so later steps leave
    them out.  A step returns a single row to the driver.
    """
    ids = _attrs(attrs)
    bits = code_bits(bins.buckets)
    per, field = 64 // bits, (1 << bits) - 1
    coded = code_array(spread(table.select("features", _label(table))), bins, ids, keep=["label"])
    packed = pack_words([F.get("codes", F.lit(p)) for p in range(len(ids))], bits)
    words = [f"_w{i}" for i in range(len(packed))]
    undecided = reliable_checkpoint(
        coded.select("label", *[w.alias(n) for w, n in zip(packed, words)])
        .groupBy(*words)
        .agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("lmin"), F.max("label").alias("lmax"))
        .select(F.array(*words).alias("words"), "n", "lmin", "lmax")
    )
    whole = F.coalesce(F.sum(F.expr("if(lmin = lmax, n, 0)")), F.lit(0)).alias("dependency")
    most, rows = undecided.agg(whole, F.coalesce(F.sum("n"), F.lit(0))).first()
    merged = F.sum("n").alias("n"), F.min("lmin").alias("lmin"), F.max("lmax").alias("lmax")
    code = F.expr(f"shiftrightunsigned(words[_p div {per}], cast({bits} * (_p % {per}) as int)) & {field}L")
    # A block is known by the codes of the chosen attributes, in the order of their choice.
    block: list[str] = []
    chosen: list[int] = []
    steps: list[tuple] = []
    decided = 0
    while decided < most:
        rest = [p for p in range(len(ids)) if p not in chosen]
        tried = undecided.withColumn("_p", F.explode(F.array(*map(F.lit, rest))))
        split = tried.groupBy("_p", *block, code.alias("_code")).agg(*merged)
        best = split.groupBy("_p").agg(whole).orderBy(F.desc("dependency"), "_p").first()
        decided += best["dependency"]
        steps.append((len(chosen) + 1, ids[best["_p"]], decided, decided / rows))
        if decided < most:
            undecided = undecided.withColumn("_p", F.lit(best["_p"])).withColumn("_code", code).drop("_p")
            if len(chosen) % per:
                undecided = undecided.withColumn(block[-1], F.shiftleft(block[-1], bits).bitwiseOR(F.col("_code")))
            else:
                block.append(f"_b{len(block)}")
                undecided = undecided.withColumn(block[-1], F.col("_code"))
            undecided = _mixed_blocks(undecided.drop("_code"), block)
        chosen.append(best["_p"])
    return table.sparkSession.createDataFrame(steps, "step int, attr int, dependency bigint, share double")


def _mixed_blocks(classes: DataFrame, block: list[str]) -> DataFrame:
    """The classes of all blocks that hold more than one label."""
    sizes = classes.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"), F.min("lmin").alias("_min"), F.max("lmax").alias("_max"))
    mixed = sizes.where("_min <> _max").select(*block, "_n")
    return reliable_checkpoint(skew_safe_join(classes, mixed, block, "_n", F.col("words"), MAX_BROADCAST_CLASSES))
