"""Mixing sources to target weights by systematic sampling.

All documents of a source expect the same number of copies: the source's
target divided by its size, at most ``MOST_COPIES``.  The documents of a
source are lined up by size and their expected copies are summed up, starting
at one random offset.  A document is emitted once for each whole number that
its own share of the sum crosses.  Because neighbours in the line have about
the same size, the words taken stay close to the target, however sizes vary.

The running sum needs no pass over a whole source in one task.  Documents are
counted in small groups that follow each other in the line; only the groups'
counts are summed up along a source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roughspark.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
# Groups of documents of about the same size, in the line of a source.
SLOTS = 256


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, size)``.

    Sources are weighted by code point order, null last, with ``WEIGHTS`` in
    turn, and share ``TOTAL_SHARE`` of all words.  A target stops at
    ``MOST_COPIES`` times the source's size; the rest is shared again among the
    others.  There is one row for each source, and only these are ordered.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    weighted = sources.withColumn("weight", weight.cast("double"))
    # Sources are full in the order of their size for their weight.  With the
    # first k full, the others share what is left; the right k is the first
    # for which none of the others exceeds its own limit.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = F.col("source_size") * MOST_COPIES
    level = (
        F.sum("source_size").over(everything) * TOTAL_SHARE - F.coalesce(F.sum(limit).over(before), F.lit(0))
    ) / F.sum("weight").over(after)
    levelled = weighted.withColumn("level", level).withColumn("fits", F.col("level") * F.col("weight") <= limit)
    common = F.min(F.when(F.col("fits"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything)
    target = F.least(limit.cast("double"), F.coalesce(common["level"] * F.col("weight"), limit.cast("double")))
    return levelled.select("source", "source_size", target.alias("target"))


def with_copies(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size, source_size, target`` and ``copies`` to ``docs(doc_id, text, source, ...)``.

    ``size`` counts the words of the text (null: none).  Repeated runs agree
    for the same seed.  Columns of the added names are replaced.  Columns of
    ``docs`` that are not used later are not read or shuffled.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    placed = _placed(docs, seed)
    counted = reliable_checkpoint(
        placed.groupBy("source", "__step", "__slot").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    )
    line = Window.partitionBy("source").orderBy("__step", "__slot").rowsBetween(Window.unboundedPreceding, -1)
    groups = counted.withColumn("__before", F.coalesce(F.sum("n").over(line), F.lit(0))).drop("n", "size")
    targets = source_targets(counted).withColumnRenamed("source", "__s")
    groups = groups.join(targets, F.col("source").eqNullSafe(F.col("__s"))).drop("__s")
    groups = groups.withColumnsRenamed({"source": "__s", "__step": "__st", "__slot": "__sl"})
    same = F.col("source").eqNullSafe(F.col("__s")) & F.expr("__step = __st and __slot = __sl")
    inside = Window.partitionBy("source", "__step", "__slot").orderBy("size", "doc_id", "__key")
    rank = F.col("__before") + F.col("__rank")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1_000_003)) / 1_000_003
    crossed = F.floor(rank * rate + offset) - F.floor((rank - 1) * rate + offset)
    ranked = placed.withColumn("__rank", F.row_number().over(inside)).join(groups, same)
    copies = F.least(crossed, F.lit(MOST_COPIES)).cast("int")
    return ranked.withColumn("copies", copies).select(*docs.columns, "size", "source_size", "target", "copies")


def _placed(docs: DataFrame, seed: int) -> DataFrame:
    """The documents with their size and their group in the line of their source."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.withColumns({"size": size, "__key": F.xxhash64("text")})
    # Sizes in a step differ by about a tenth.
    step = F.floor(F.log1p("size") * 10).cast("int")
    slot = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "__key"), F.lit(SLOTS)).cast("int")
    return sized.withColumns({"__step": step, "__slot": slot})


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; ``copy`` numbers the copies from 1."""
    taken = with_copies(docs, seed).where("copies > 0")
    return taken.select(*[c for c in docs.columns if c != "copy"], F.explode(F.expr("sequence(1, copies)")).alias("copy"))
