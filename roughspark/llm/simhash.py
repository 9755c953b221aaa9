"""SimHash near-duplicates: fingerprints compared exactly, tile against tile.

A fingerprint has a bit set where more than half of the document's shingle
hashes have it set.  Two documents are linked when their fingerprints differ
in at most ``radius`` bits.

Equal fingerprints are merged first, so copies cost nothing afterwards.  The
distinct fingerprints are packed into tiles of bounded size.  All fingerprints
of a tile have the same four population counts, one for each 16-bit quarter.
The sum of the differences of these counts is a lower bound of the number of
differing bits, so only tiles whose counts are at most ``radius`` apart meet;
those are compared in full by exclusive-or and bit counts.  Tiles of a crowded
count are split, never cut short.  Each comparison returns a spanning forest
of the links it finds, so a large group of near copies stays linear in size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roughspark.llm.components import connected_components
from roughspark.llm.tokens import chunks, find_words, runs_of, xxh64
from roughspark.session import reliable_checkpoint

# Fingerprints in a tile, on average at most; a pair of tiles is 8 KB.
TILE = 512
# Links held before they are reduced to a forest.
MAX_LINKS = 1_000_000


def fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    """SimHash of each text's word shingles as signed 64-bit numbers; no words give 0."""
    out = [np.empty(0, np.int64)]
    for _, part in chunks(texts):
        words = find_words(part, lower=True)
        # A text of fewer words is one shingle: its whole sequence.
        size = np.minimum(np.diff(words.bounds), shingle)
        firsts, many = runs_of(words, shingle)
        short = np.flatnonzero((size > 0) & (size < shingle))
        hashes = xxh64(words.data, words.starts[firsts], words.ends[firsts + shingle - 1], 42)
        whole = xxh64(words.data, words.starts[words.bounds[short]], words.ends[words.bounds[short + 1] - 1], 42)
        prints = np.zeros(len(part), np.uint64)
        prints[short] = whole
        full = np.flatnonzero(many)
        ends = np.cumsum(many[full])
        for t, i, j in zip(full.tolist(), (ends - many[full]).tolist(), ends.tolist()):
            prints[t] = majority(hashes[i:j])
        out.append(prints.view(np.int64))
    return pa.array(np.concatenate(out))


def majority(hashes: np.ndarray) -> np.uint64:
    """The bits that are set in more than half of the hashes."""
    counts = np.zeros(64, np.float64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at : at + 65_536].view(np.uint8)).reshape(-1, 64).astype(np.float32)
        counts += np.ones(len(bits), np.float32) @ bits
    return np.packbits(2 * counts > len(hashes)).view(np.uint64)[0]


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text as a ``long`` column."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return fingerprints(texts, shingle)

    return of_texts(text)


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs(doc_id, text)``.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest
    ``doc_id`` that can be reached over links.  A null or blank text has the
    fingerprint zero and is linked like any other.  A null ``doc_id`` belongs
    to its group but never names it unless the group has no other.
    """
    marked = reliable_checkpoint(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fp")))
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("least"))
    joined = _with_roots(distinct, radius)
    named = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = joined.select("fp", "root").join(named, "root").drop("root")
    return marked.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_first_copies(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of each group of near copies in ``docs(doc_id, text, ...)``: the one with the smallest id.

    Rows are told apart by all their columns, so an id that occurs with
    different texts loses only the rows that are copies, and of fully repeated
    rows one stays.  Rows without an id all stay.
    """
    known = docs.where("doc_id is not null").withColumn("__row", F.xxhash64(*docs.columns))
    marked = reliable_checkpoint(known.select("doc_id", "__row", fingerprint_column(F.col("text"), shingle).alias("fp")))
    first = marked.groupBy("fp").agg(F.min(F.struct("doc_id", "__row")).alias("first"))
    kept = _with_roots(first, radius).groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    # Repeated rows are merged where they are read, before they meet in one task.
    rows = known.dropDuplicates(["doc_id", "__row"]).join(kept, ["doc_id", "__row"], "left_semi")
    return rows.select(*docs.columns).union(docs.where("doc_id is null"))


def _with_roots(distinct: DataFrame, radius: int) -> DataFrame:
    """Add ``root``, the smallest fingerprint that each distinct ``fp`` is linked to."""
    roots = connected_components(close_pairs(distinct.select("fp"), radius)).withColumnsRenamed({"node": "fp"})
    return distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def close_pairs(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct values ``fp`` at most ``radius`` bits apart.

    The links are a forest for each tile comparison: they connect exactly the
    values that all close pairs connect.
    """
    tiles = _tiles(fingerprints)
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius and s >= (0,) * 4]
    step = F.explode(F.expr("array(" + ", ".join(f"array{s}" for s in steps) + ")"))
    left = tiles.select("tile", "fps", "counts", step.alias("s")).select(
        F.col("tile").alias("tile_a"),
        F.col("fps").alias("fps_a"),
        F.zip_with("counts", "s", lambda c, d: c + d).alias("counts"),
        F.expr("forall(s, d -> d = 0)").alias("same"),
    )
    pairs = left.join(tiles, "counts").where("not same or tile_a <= tile").select("fps_a", "fps")
    return pairs.mapInArrow(lambda batches: _compare(batches, radius), "a long, b long").distinct()


def _tiles(fingerprints: DataFrame) -> DataFrame:
    counts = F.array(*[F.bit_count(F.shiftrightunsigned("fp", 16 * i).bitwiseAND(F.lit(65_535))) for i in range(4)])
    cells = fingerprints.select("fp", counts.alias("counts"))
    # At most 17 ** 4 rows: each quarter has 0 to 16 bits set.
    slots = cells.groupBy("counts").agg(F.ceil(F.count("*") / TILE).cast("int").alias("slots"))
    slot = F.pmod(F.xxhash64("fp"), F.col("slots")).cast("int")
    packed = cells.join(F.broadcast(slots), "counts").groupBy("counts", slot.alias("tile"))
    return packed.agg(F.collect_list("fp").alias("fps"))


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = [batch.column(i) for i in (0, 1)]
        values = [s.flatten().to_numpy(zero_copy_only=False).view(np.uint64) for s in sides]
        offsets = [(s.offsets.to_numpy() - s.offsets[0].as_py()).tolist() for s in sides]
        found, held = [], 0
        for i in range(batch.num_rows):
            a, b = (v[o[i] : o[i + 1]] for v, o in zip(values, offsets))
            at = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= radius)
            if len(at[0]):
                found.append(np.stack((a[at[0]], b[at[1]])))
                held += len(at[0])
            if held > MAX_LINKS:
                found, held = [forest(np.concatenate(found, axis=1))], 0
        if found:
            links = forest(np.concatenate(found, axis=1)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])


def forest(links: np.ndarray) -> np.ndarray:
    """Stars that connect the same values as the two rows of ``links``."""
    nodes, ends = np.unique(links, return_inverse=True)
    a, b = ends.reshape(links.shape)
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
    own = label != np.arange(len(nodes))
    return np.stack((nodes[own], nodes[label[own]]))
