"""MinHash fingerprints of texts, their likeness, and near-duplicate links.

A fingerprint holds, for each of ``PERMUTATIONS`` universal hash functions,
16 bits of the smallest hash among the text's word shingles.  The share of
equal positions estimates the Jaccard similarity of the two shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roughspark.llm.components import connected_components
from roughspark.llm.simhash import forest
from roughspark.llm.tokens import SpanHash, chunks, find_words, mix, runs_of, word_hashes
from roughspark.session import reliable_checkpoint

PERMUTATIONS = 64
SHINGLE = 5
# Positions of a band: texts that agree on all of them are compared.
BAND = 4
# Bytes of text in a tile, on average at most, and how many texts it holds then.
TILE = 1 << 20
MOST_TEXTS = 512
# Shingles that are counted together when two tiles are compared.
STEP = 4096
# Keys of texts that are sent to every executor at most.
MOST_BROADCAST = 500_000

_FACTORS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, PERMUTATIONS + 1001, dtype=np.uint64))


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of 16-bit minima for each text; a text without words has zeros."""
    out = [np.zeros((0, PERMUTATIONS), np.uint16)]
    for _, part in chunks(texts):
        words = find_words(part)
        count = np.diff(words.bounds)
        spans = SpanHash(word_hashes(words))
        at, many = runs_of(words, SHINGLE)
        # A shorter text is one shingle: all of its words.
        few = np.flatnonzero((count > 0) & (count < SHINGLE))
        rows = np.zeros((len(part), PERMUTATIONS), np.uint16)
        full = np.flatnonzero(many)
        groups = (
            (full, spans.of(at, at + SHINGLE), np.cumsum(many[full]) - many[full]),
            (few, spans.of(words.bounds[few], words.bounds[few + 1]), np.arange(len(few))),
        )
        for texts_of, hashes, starts in groups:
            if not len(texts_of):
                continue
            for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
                least = np.minimum.reduceat((hashes * factor + shift) >> np.uint64(32), starts)
                rows[texts_of, i] = least & np.uint64(0xFFFF)
        out.append(rows)
    return np.concatenate(out)


@F.arrow_udf(T.BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text as bytes; a null text is empty."""
    return pa.array([row.tobytes() for row in signatures(texts)], pa.binary())


@F.arrow_udf(T.DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of equal positions of two fingerprints; null if one is null."""
    return pa.array(
        [
            float(np.mean(np.frombuffer(x, np.uint16) == np.frombuffer(y, np.uint16))) if x and y else None
            for x, y in zip(a.to_pylist(), b.to_pylist())
        ],
        pa.float64(),
    )


def with_next(docs: DataFrame) -> DataFrame:
    """Add ``next_text`` and ``next_fingerprint`` of the next document by descending ``doc_id``.

    After the last document comes the first.  Rows with equal ids follow each
    other by text.  Rows without an id have no next document.  ``docs`` has
    ``doc_id`` and ``text``; ``fingerprint`` is added.  Each text is shuffled
    once, to a bucket of neighbouring ids; the largest id of a bucket also goes
    to the bucket above, where it is the last document's successor.
    """
    spark = docs.sparkSession
    wanted = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / wanted for i in range(1, wanted)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 10 * wanted)).first()[0]
    cuts = sorted(set(cuts or []))
    no_id = -1 - F.pmod(F.xxhash64("text"), F.lit(wanted)).cast("int")
    bucket = F.coalesce(F.expr(_bucket(cuts, 0)), no_id)
    tops = docs.where("doc_id is not null").groupBy(F.expr(_bucket(cuts, 0)).alias("b")).agg(F.max("doc_id")).collect()
    tops = sorted(map(tuple, tops))
    # The top of each bucket follows the last document of the next bucket up, that of the highest the very last.
    above = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}
    guest = F.expr("case doc_id " + " ".join(f"when {k} then {v}" for k, v in above.items()) + " end" if above else "null")
    own = F.struct(bucket.alias("b"), F.lit(0).alias("guest"))
    second = F.when(guest.isNotNull(), F.struct(guest.cast("int").alias("b"), F.lit(1).alias("guest")))
    # Fingerprints are taken before the shuffle: after a Python step Spark would shuffle again for the window.
    marked = docs.select("doc_id", "text", fingerprint("text").alias("fingerprint"), F.array_compact(F.array(own, second)).alias("p"))
    placed = marked.withColumn("p", F.explode("p")).select("doc_id", "text", "fingerprint", "p.*")
    order = Window.partitionBy("b").orderBy("guest", F.desc("doc_id"), "text")
    following = {f"next_{c}": F.when(F.col("doc_id").isNotNull(), F.lead(c).over(order)) for c in ("text", "fingerprint")}
    return placed.withColumns(following).where("guest = 0").drop("b", "guest")


def _bucket(cuts: list[int], first: int) -> str:
    """SQL for the number of cuts that are at most ``doc_id``, by binary search; null for a null id."""
    if not cuts:
        return f"if(doc_id is null, null, {first})"
    half = len(cuts) // 2
    return f"if(doc_id < {cuts[half]}, {_bucket(cuts[:half], first)}, {_bucket(cuts[half + 1:], first + half + 1)})"


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, component_id)``: documents connected by texts with at least this Jaccard similarity.

    See ``text_groups``.  A null text is empty; texts without words are equal.
    """
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("key"))
    return keyed.join(text_groups(docs, similarity), "key").drop("key")


def text_key(text: Column) -> Column:
    """What ``text_groups`` names a text by."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def text_groups(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(key, component_id)`` for each distinct text of ``docs(doc_id, text)``.

    Texts meet where all positions of a band agree.  Every pair that meets is
    compared by the exact similarity of its shingle sets.  A band's texts are
    dealt to tiles of bounded size, and each pair of tiles is one group of
    rows, so a band of any size is compared in full and in parallel.  Each
    comparison returns a spanning forest of its links.  ``component_id`` is
    the smallest ``doc_id`` that can be reached over links.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.greatest(F.octet_length(text), F.lit(TILE // MOST_TEXTS)).cast("long")
    marked = docs.select("doc_id", text_key(F.col("text")).alias("key"), size.alias("size"), fingerprint(text).alias("f"))
    marked = marked.groupBy("key").agg(F.min("doc_id").alias("least"), F.first("size").alias("size"), F.first("f").alias("f"))
    marked = reliable_checkpoint(marked)
    members = reliable_checkpoint(_band_members(marked))
    wanted = members.select("key").distinct()
    if wanted.count() <= MOST_BROADCAST:
        wanted = F.broadcast(wanted)
    texts = docs.select(text_key(F.col("text")).alias("key"), text.alias("text")).join(wanted, "key", "left_semi")
    sets = texts.groupBy("key").agg(F.first("text").alias("text")).select("key", _shingles("text").alias("s"))
    slot = F.pmod(F.xxhash64("key"), F.col("slots"))
    cells = members.withColumn("slot", slot).withColumn("other", F.explode(F.expr("sequence(0L, slots - 1)")))
    cells = cells.select("key", "band", "slot", F.least("slot", "other").alias("i"), F.greatest("slot", "other").alias("j"))
    links = cells.join(sets, "key").groupBy("band", "i", "j").applyInArrow(lambda t: _alike(t, similarity), "a long, b long")
    roots = connected_components(links.distinct()).toDF("key", "root")
    named = marked.select("key", "least").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    names = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return named.join(names, "root").select("key", "component_id")


def _band_members(marked: DataFrame) -> DataFrame:
    """``(band, key, slots)`` of bands with several texts; of bands with the same texts, one stands for all."""
    bands = [F.xxhash64(F.lit(i), F.substring("f", 2 * BAND * i + 1, 2 * BAND)) for i in range(PERMUTATIONS // BAND)]
    buckets = marked.select("key", "size", F.explode(F.array(*bands)).alias("band"))
    texts = [F.count("*").alias("n"), F.bit_xor("key").alias("x"), F.bit_xor(F.xxhash64("key")).alias("y")]
    slots = F.ceil(F.sum("size") / TILE).alias("slots")
    shared = buckets.groupBy("band").agg(*texts, slots).where("n > 1")
    shared = shared.groupBy("n", "x", "y").agg(F.min("band").alias("band"), F.first("slots").alias("slots"))
    return buckets.join(shared.select("band", "slots"), "band").select("band", "key", "slots")


def _alike(cell: pa.Table, similarity: float) -> pa.Table:
    """Links between the texts of two tiles, or within one, whose shingle sets are alike enough."""
    keys, slot, i, j = (cell.column(c).to_numpy() for c in ("key", "slot", "i", "j"))
    sets = cell.column("s").combine_chunks()
    size = sets.value_lengths().to_numpy()
    values, at, many = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # Only shingles of several texts count; they are numbered anew.
    number = np.where(many > 1, np.cumsum(many > 1) - 1, -1)[at]
    row, number = np.repeat(np.arange(len(keys)), size)[number >= 0], number[number >= 0]
    order = np.argsort(number, kind="stable")
    row, number = row[order], number[order]
    a, b = np.flatnonzero(slot == i), np.flatnonzero(slot == j)
    shared = np.zeros((len(a), len(b)), np.float64)
    total = int(number[-1]) + 1 if len(number) else 0
    for first in range(0, total, STEP):
        low, high = np.searchsorted(number, (first, first + STEP))
        has = np.zeros((len(keys), min(STEP, total - first)), np.float32)
        has[row[low:high], number[low:high] - first] = 1
        shared += has[a] @ has[b].T
    near = np.nonzero(shared >= similarity * (size[a][:, None] + size[b] - shared))
    links = np.stack((keys[a[near[0]]], keys[b[near[1]]]))
    links = forest(links) if links.size else links
    return pa.table({"a": links[0], "b": links[1]})


@F.arrow_udf(T.ArrayType(T.LongType()))
def _shingles(texts: pa.Array) -> pa.Array:
    out = []
    for _, part in chunks(texts):
        words = find_words(part)
        spans, count = SpanHash(word_hashes(words)), np.diff(words.bounds)
        for first, n in zip(words.bounds[:-1].tolist(), count.tolist()):
            at = np.arange(first, first + max(n - SHINGLE + 1, min(n, 1)))
            out.append(np.unique(spans.of(at, np.minimum(at + SHINGLE, first + n))).view(np.int64))
    return pa.array(out, pa.list_(pa.int64()))
