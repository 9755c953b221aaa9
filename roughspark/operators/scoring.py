"""Dependency scores of many attribute subsets in one distributed plan.

A *block* is a short list of attributes.  Scoring every subset of a block
(``2^k - 1`` of them, or ``2^k - 2`` without the whole block) naively costs
one pass over the rows per subset, or one record per row and block.  Instead
the rows are counted where they are coded:

1. A task codes its rows and counts, for each subset of each block, the rows
   of each class (equal codes) with their smallest and largest label.  One
   record leaves the task for each class that it has seen, so a class holding
   a third of all rows costs no more than any other.  Of a block of more than
   ``NARROW`` attributes only the classes of the whole block are counted, and
   its subsets are derived from these, each of which is smaller than the rows.
2. The records of a class are merged, with ``sum(n)``, ``min`` and ``max`` of
   the label.
3. Per subset, the rows of classes whose smallest and largest label are equal
   are summed: the dependency.

The layout of blocks travels to the tasks as data and is joined to the result
as a small table, so its length is bounded by memory and not by a plan.

Grouping columns (for example one station) run an independent search for each
of their values.  Rows are then brought together by group first, and a group
that fits one task leaves it as one record per subset.  Larger groups are
split and merged like a table without groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roughspark.functions.codes import code_bits
from roughspark.functions.hashing import order_key
from roughspark.operators.bins import Bins, batch_coder, code_array
from roughspark.session import spread

# Blocks of at most this many attributes are counted subset by subset in the tasks.
NARROW = 6
# Rows that a task counts together, and rows of a group that are not split.
HELD_ROWS = 100_000
# Records that leave a task at once.
OUT_ROWS = 200_000
# Subset masks generated at once; larger blocks expand in runs of this many.
MASK_RUN = 1 << 16
# Blocks whose layout table is sent to every executor at most.
MOST_BROADCAST = 1_000_000

BLOCK_COLS = ["run", "iteration", "block"]


@dataclass(frozen=True)
class Block:
    """One block of a layout: its place (run, iteration, block) and its attributes."""

    run: int
    iteration: int
    block: int
    attrs: tuple

    @property
    def size(self) -> int:
        return len(self.attrs)


def _norm_label(df: DataFrame, label: str) -> Column:
    dtype = dict(df.dtypes)[label]
    if dtype in ("double", "float"):
        return (F.col(label).cast("double") + F.lit(0.0)).alias("label")
    return F.col(label).alias("label")


def _signed64(v: int) -> int:
    v &= (1 << 64) - 1
    return v - (1 << 64) if v >= (1 << 63) else v


def _subset_keys(words: list[str], mask: Column, bits: int, width: int) -> list[Column]:
    """Keep the packed fields of ``words`` whose position bit is set in ``mask``."""
    field, per = (1 << bits) - 1, 64 // bits
    out = []
    for i, word in enumerate(words):
        kept = F.lit(0).cast("long")
        for p in range(i * per, min(width, (i + 1) * per)):
            keep = F.getbit(mask, F.lit(p)) == 1
            const = F.lit(_signed64(field << (bits * (p - i * per)))).cast("long")
            kept = kept.bitwiseOR(F.when(keep, F.col(word).bitwiseAND(const)).otherwise(F.lit(0).cast("long")))
        out.append(kept.alias(word))
    return out


def mask_attrs(block_attrs: Column, mask: Column) -> Column:
    """The attributes selected by ``mask`` (bit ``p`` = position ``p``), ascending."""
    return F.array_sort(
        F.filter(block_attrs, lambda _x, i: F.getbit(mask, i) == 1)
    )


def layout_frame(spark, blocks: list[Block]) -> DataFrame:
    """The blocks as a small DataFrame ``slot, run, iteration, block, attrs``; ``slot`` is the index in the list."""
    columns = {
        "slot": pa.array(range(len(blocks)), pa.int32()),
        **{c: pa.array([getattr(b, c) for b in blocks], pa.int32()) for c in BLOCK_COLS},
        "attrs": pa.array([list(b.attrs) for b in blocks], pa.list_(pa.int32())),
    }
    return spark.createDataFrame(pa.table(columns))


def _join_layout(rows: DataFrame, layout: DataFrame, on, n_blocks: int) -> DataFrame:
    """Join the layout, which has one row for each block."""
    return rows.join(F.broadcast(layout) if n_blocks <= MOST_BROADCAST else layout, on)


def _max_mask(k: Column, include_full: bool) -> Column:
    return F.pow(F.lit(2), k).cast("long") - F.lit(1 if include_full else 2)


def _each_mask(df: DataFrame, size_of: Column, include_full: bool, width: int) -> DataFrame:
    """Every row of ``df`` once for each subset ``mask`` of its block, ``1..max``."""
    last = _max_mask(size_of, include_full)
    first = F.lit(1).cast("long")
    rows = df
    if (1 << width) > MASK_RUN:
        rows = df.withColumn("_run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(last / MASK_RUN))))
        start = F.col("_run") * MASK_RUN
        first, last = F.greatest(start, first), F.least(start + (MASK_RUN - 1), last)
    return rows.select(*df.columns, F.explode(F.sequence(first, last)).alias("mask"))


def _class_counter(
    codes_of, blocks: list[tuple[int, list[int]]], base: int, include_full: bool, group_cols: list[str], whole_blocks: bool
):
    """A task that turns coded rows into class counts.

    ``blocks`` lists each block's slot and the places of its attributes in the
    codes.  Its records are ``*group_cols, slot, mask, key.., n, lmin, lmax``.
    A group marked ``_whole`` gives one record per subset, which stands for all
    its consistent classes.
    """
    from roughspark.functions.kernels import count_classes, subset_keys

    narrow = not whole_blocks
    bits = code_bits(base - 1)
    per_word = 64 // bits
    n_words = 1 if narrow else -(-max(len(places) for _, places in blocks) // per_word)

    def rank(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
        """The place of each value among the sorted distinct values, and these values; null comes last."""
        encoded = column.combine_chunks().dictionary_encode("encode")
        order = encoded.dictionary.sort()
        places = pa.compute.index_in(encoded.dictionary, order).to_numpy()
        return places[encoded.indices.to_numpy()], order

    def wide_keys(codes: np.ndarray) -> Iterator[tuple]:
        """The whole block only, its codes packed into several words."""
        words = np.zeros((len(codes), n_words), np.uint64)
        for p in range(codes.shape[1]):
            shift = np.uint64(bits * (p % per_word))
            words[:, p // per_word] |= codes[:, p].astype(np.uint64) << shift
        kinds, key = np.unique(words, axis=0, return_inverse=True)
        yield 0, key.reshape(-1), kinds.view(np.int64)

    def classes(codes: np.ndarray, info: pa.Table) -> Iterator[pa.RecordBatch]:
        group = np.zeros(len(codes), np.int64)
        for c in group_cols:
            places, values = rank(info.column(c))
            group = group * len(values) + places
        _, example, group = np.unique(group, return_index=True, return_inverse=True)
        label, labels = rank(info.column("label"))
        pairs, pair = np.unique(group * len(labels) + label, return_inverse=True)
        group_of, label_of = np.divmod(pairs, len(labels))
        whole = info.column("_whole").to_numpy()[example] if group_cols else np.zeros(1, bool)
        part = info.column("_part")[0].as_py() if "_part" in info.column_names else (0, 1)
        for slot, places in blocks[part[0] :: part[1]]:
            own = codes[:, places]
            for mask, key, last in subset_keys(own, base, include_full) if narrow else wide_keys(own):
                cells = base**last if narrow else len(last)
                keys, n, low, high = count_classes(key, cells, pair, group_of)
                words = keys[:, None] if narrow else last[keys]
                if whole.any():
                    agreed = np.where(label_of[low] == label_of[high], n, 0)
                    sums = np.bincount(group_of[low], agreed, len(whole)).astype(np.int64)[whole]
                    first = np.searchsorted(group_of, np.flatnonzero(whole))
                    split = ~whole[group_of[low]]
                    n, low, high = (np.append(x[split], y) for x, y in ((n, sums), (low, first), (high, first)))
                    words = np.concatenate((words[split], np.full((len(sums), n_words), -1)))
                yield slot, mask, words, n, example[group_of[low]], label_of[low], label_of[high]

    def to_batch(found: list[tuple], info: pa.Table) -> pa.RecordBatch:
        _, labels = rank(info.column("label"))
        sizes = [len(f[3]) for f in found]
        words, n, rows, low, high = (np.concatenate(c) for c in list(zip(*found))[2:])
        arrays = [info.column(c).combine_chunks().take(pa.array(rows)) for c in group_cols]
        arrays += [pa.array(np.repeat([f[0] for f in found], sizes), pa.int32())]
        arrays += [pa.array(np.repeat([f[1] for f in found], sizes), pa.int64())]
        arrays += [pa.array(words[:, i], pa.int64()) for i in range(n_words)]
        arrays += [pa.array(n, pa.int64()), labels.take(pa.array(low)), labels.take(pa.array(high))]
        names = [*group_cols, "slot", "mask", *(f"key{i}" for i in range(n_words)), "n", "lmin", "lmax"]
        return pa.RecordBatch.from_arrays(arrays, names)

    def count(codes: np.ndarray, info: pa.Table) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for part in classes(codes, info):
            found.append(part)
            size += len(part[3])
            if size > OUT_ROWS:
                yield to_batch(found, info)
                found, size = [], 0
        if size:
            yield to_batch(found, info)

    def complete(info: pa.Table) -> int:
        """Rows before the last group, of which more may follow."""
        same = np.ones(len(info), bool)
        for c in group_cols:
            places, _ = rank(info.column(c))
            same &= places == places[-1]
        return int(same.argmax())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, info = [], []
        for batch in batches:
            if batch.num_rows:
                codes.append(codes_of(batch).astype(np.int32))
                info.append(batch.select([c for c in batch.schema.names if c not in ("features", "codes")]))
            if sum(map(len, codes)) >= HELD_ROWS:
                held, table = np.concatenate(codes), pa.Table.from_batches(info)
                ready = complete(table) if group_cols else len(table)
                if ready:
                    yield from count(held[:ready], table[:ready])
                codes, info = [held[ready:]], table[ready:].combine_chunks().to_batches()
        if sum(map(len, codes)):
            yield from count(np.concatenate(codes), pa.Table.from_batches(info))

    return run, n_words


def block_classes(
    table: DataFrame, bins: Bins, blocks: list[Block], include_full: bool, group_cols: list[str], whole_blocks: bool = False
) -> tuple[DataFrame, list[str]]:
    """``*group_cols, slot, mask, key.., n, lmin, lmax``: the merged classes, and the names of the key columns.

    With ``whole_blocks`` only the classes of whole blocks are counted, with
    ``mask`` 0 and their codes packed into the key columns.
    """
    needed = sorted({a for b in blocks for a in b.attrs})
    positions = {a: i for i, a in enumerate(needed)}
    places = [(i, [positions[a] for a in b.attrs]) for i, b in enumerate(blocks)]
    label = table.schema["label"].dataType
    fields = [table.schema[c] for c in group_cols] + [T.StructField("slot", T.IntegerType()), T.StructField("mask", T.LongType())]
    if group_cols:
        # Rows of a group meet in one task unless there are too many.
        rows = F.col("_rows") if "_rows" in table.columns else F.lit(None).cast("long")
        whole = F.coalesce(rows <= HELD_ROWS, F.lit(False)) & F.lit(not whole_blocks)
        whole = whole.alias("_whole")
        salt = F.pmod(F.xxhash64("features"), F.coalesce(F.ceil(rows / HELD_ROWS), F.lit(1_000))).alias("_salt")
        carried = table.select("*", whole, salt)
        coded = code_array(carried, bins, needed, [*group_cols, "label", "_whole", "_salt"])
        coded = coded.repartition(*group_cols, "_salt").sortWithinPartitions(*group_cols).drop("_salt")

        def codes_of(batch: pa.RecordBatch) -> np.ndarray:
            return batch.column("codes").flatten().to_numpy().reshape(batch.num_rows, -1)
    else:
        coded, codes_of = _dealt(table.select("features", "label"), len(blocks)), batch_coder(bins, needed)
    run, n_words = _class_counter(codes_of, places, bins.buckets + 1, include_full, group_cols, whole_blocks)
    words = [f"key{i}" for i in range(n_words)]
    fields += [T.StructField(c, T.LongType()) for c in [*words, "n"]]
    fields += [T.StructField(c, label) for c in ("lmin", "lmax")]
    counted = coded.mapInArrow(run, T.StructType(fields))
    merged = counted.groupBy(*group_cols, "slot", "mask", *words)
    return merged.agg(F.sum("n").alias("n"), F.min("lmin").alias("lmin"), F.max("lmax").alias("lmax")), words


def _dealt(rows: DataFrame, n_blocks: int) -> DataFrame:
    """Give every core work: a small table with many blocks is copied, and each copy counts its part of the blocks."""
    parts = max(rows.rdd.getNumPartitions(), 1)
    copies = min(-(-rows.sparkSession.sparkContext.defaultParallelism // parts), n_blocks // 16)
    if copies < 2:
        return spread(rows)
    part = F.explode(F.array(*[F.array(F.lit(i), F.lit(copies)) for i in range(copies)])).alias("_part")
    copied = rows.select("*", part).withColumn("_task", F.spark_partition_id() * copies + F.col("_part")[0])
    return copied.repartitionById(parts * copies, "_task").drop("_task")


def score_blocks(
    table: DataFrame,
    bins: Bins,
    blocks: list[Block],
    *,
    include_full: bool = False,
    group_cols: list[str] | None = None,
    label: str = "label",
) -> DataFrame:
    """Dependency of every subset of every block.

    Returns ``*group_cols, run, iteration, block, mask, size, dependency``.
    Bit ``p`` of ``mask`` selects position ``p`` of the block.  Subsets are
    those of 1 to ``k - 1`` attributes, or 1 to ``k`` with ``include_full``.
    A block of ``k`` attributes has about ``2^k`` of them, and the work grows
    with that number times its classes.
    Blocks that have no subsets to score (one attribute without
    ``include_full``) give no rows.  Inside the plan a block is one ``slot``,
    its index in the layout.  Labels are not null.
    """
    G = list(group_cols or [])
    spark = table.sparkSession
    min_size = 1 if include_full else 2
    blocks = [b for b in blocks if b.size >= min_size]
    if not blocks:
        return spark.range(0).select(
            *[F.lit(None).cast(dict(table.dtypes)[g]).alias(g) for g in G],
            *[F.lit(0).alias(c) for c in BLOCK_COLS],
            F.lit(0).cast("long").alias("mask"),
            F.lit(0).alias("size"),
            F.lit(0).cast("long").alias("dependency"),
        )
    width = max(b.size for b in blocks)
    layout = layout_frame(spark, blocks)
    sizes = layout.select("slot", F.size("attrs").alias("k"))
    wide = width > NARROW
    classes, words = block_classes(labelled_rows(table, label, G), bins, blocks, include_full, G, wide)
    if wide:
        masked = _each_mask(_join_layout(classes.drop("mask"), sizes, "slot", len(blocks)), F.col("k"), include_full, width)
        classes = merge_subsets(masked, words, code_bits(bins.buckets), width, [*G, "slot"])
    decided = classes.select(*G, "slot", "mask", F.when(F.col("lmin") == F.col("lmax"), F.col("n")).otherwise(0).alias("dep"))
    if not G:
        # Every subset gets a score even when the table has no rows.
        zero = _each_mask(sizes, F.col("k"), include_full, width).select("slot", "mask", F.lit(0).cast("long").alias("dep"))
        decided = decided.unionByName(zero)
    scored = decided.groupBy(*G, "slot", "mask").agg(F.sum("dep").alias("dependency"))
    placed = _join_layout(scored, layout.drop("attrs"), "slot", len(blocks))
    return placed.select(*G, *BLOCK_COLS, "mask", F.bit_count("mask").cast("int").alias("size"), "dependency")


def labelled_rows(table: DataFrame, label: str, group_cols: list[str]) -> DataFrame:
    """The columns that counting classes needs."""
    extra = [c for c in ("_lo", "_hi", "_rows") if c in table.columns]
    return table.select(*group_cols, "features", _norm_label(table, label), *extra)


def merge_subsets(masked: DataFrame, words: list[str], bits: int, width: int, keys: list[str]) -> DataFrame:
    """Merge the classes of whole blocks, once for each ``mask``, into those of the subsets."""
    kept = masked.select(*keys, "mask", *_subset_keys(words, F.col("mask"), bits, width), "n", "lmin", "lmax")
    return kept.groupBy(*keys, "mask", *words).agg(
        F.sum("n").alias("n"), F.min("lmin").alias("lmin"), F.max("lmax").alias("lmax")
    )


def best_subsets(scored: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Per block, all subsets of the highest dependency and then the fewest attributes."""
    keys = list(group_cols or []) + BLOCK_COLS
    w = Window.partitionBy(*keys).orderBy(F.col("dependency").desc(), F.col("size").asc())
    return scored.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def pick_one(reducts: DataFrame, seed: int, group_cols: list[str] | None = None) -> DataFrame:
    """One reduct per block, each tie equally likely under the seeded order.

    The order key is ``md5('pick:seed[:group values]:run:iteration:block:mask')``.
    """
    G = list(group_cols or [])
    keys = G + BLOCK_COLS
    ok = order_key("pick", seed, *G, "run", "iteration", "block", "mask")
    value = F.struct("mask", "attrs") if "attrs" in reducts.columns else F.struct("mask")
    picked = reducts.groupBy(*keys).agg(F.min_by(value, ok).alias("_pick"))
    return picked.select(*keys, "_pick.*")


def with_attrs(scored: DataFrame, blocks: list[Block]) -> DataFrame:
    """Attach ``attrs`` (ascending ids of the subset) from the block layout.

    The layout has one row per block, a size fixed by the job parameters.
    """
    layout = layout_frame(scored.sparkSession, blocks).drop("slot").withColumnRenamed("attrs", "_block_attrs")
    joined = _join_layout(scored, layout, BLOCK_COLS, len(blocks))
    return joined.withColumn("attrs", mask_attrs(F.col("_block_attrs"), F.col("mask"))).drop("_block_attrs")
