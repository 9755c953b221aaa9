"""Removal of long word sequences that an earlier document already has.

A window is ``window`` consecutive words of one document.  Each word that lies
in a window which also starts in a document with a smaller id is removed.

Texts become walks through a De Bruijn graph of their words.  A graph with one
edge for each word would be far larger than the texts, so only some k-mers make
edges: each window is named after the k-mer with the smallest hash in it (k is
half a window), and neighbouring windows of the same name are one edge.  Edges
that follow each other share all words of a window but one: their node.

1. Edges whose k-mer occurs in a single document are dropped: no other document
   can have any of their windows.
2. Equal edges are merged.  An edge that is always followed by the same edge,
   which never follows another, has no branch at its end.  Such edges are joined
   into paths.  All edges of a path occur in the same documents, so a document
   that is not the first with a path loses it as one span.
3. Only where a k-mer names several different edges can a part of an edge recur.
   There, the first document of each edge is read again at the coordinates of
   the edge, and its windows are compared one by one.

A window that recurs has the same k-mer in both documents, so nothing is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roughspark.llm.tokens import SpanHash, chunks, find_words, runs_of, word_hashes
from roughspark.operators.joins import skew_safe_join
from roughspark.session import reliable_checkpoint

# ``edge`` is a hash of all words of an edge, ``before`` that of the edge before it in the text (0 for none).
EDGES = "doc_id long, key long, start int, windows int, kmer long, edge long, before long"
WINDOWS = "doc_id long, key long, start int, kmer long, hash long"
# Rows of a few numbers that are sent to every executor at most.
MOST_BROADCAST = 200_000
RESULT = (
    T.StructType().add("n_words", "long").add("n_removed", "long").add("kept_text", "string").add("kept_sha256", "string")
)


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Add ``n_words, n_removed, kept_text`` and ``kept_sha256`` to ``docs(doc_id, text, ...)``.

    ``kept_text`` is the text itself if nothing was removed, otherwise its
    kept words joined by single spaces; ``kept_sha256`` is always taken of the
    words joined by single spaces.  A null text has no words.  Rows with equal
    ids are one document to each other: none is earlier.  A row with a null id
    keeps all its words and is no source for others.  The added names replace
    columns of the same name.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text", "kept_sha256")
    # The texts are shuffled once: both uses below read the same exchange, as the key is never null.
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = keyed.repartition(n, "__key")
    shared = reliable_checkpoint(_shared_edges(keyed, window))
    walks = reliable_checkpoint(shared.join(_merged_edges(shared), ["kmer", "edge"]))
    whole = _paths(walks.where("first < doc_id"), window)
    parts = _partial_repeats(placed, walks.where("first = doc_id"), window)
    spans = whole.union(parts.select("key", "start", (F.col("start") + window).alias("end")))
    spans = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("__spans"))
    joined = placed.join(spans.withColumnRenamed("key", "__of"), F.col("__key") == F.col("__of"), "left")
    cut = _cut(F.col("text"), F.col("__spans.start"), F.col("__spans.end"))
    return joined.withColumn("__cut", cut).select(*docs.columns, "__cut.*")


def _meet(rows: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """Join places in texts to ``found``, which has one row per key and its number ``n`` of places."""
    return skew_safe_join(rows, found, keys, "n", F.struct("key", "start"), MOST_BROADCAST)


def _shared_edges(keyed: DataFrame, window: int) -> DataFrame:
    """Edges with a k-mer that occurs in at least two documents."""
    known = keyed.where("doc_id is not null").select("doc_id", "__key", "text")
    edges = known.mapInArrow(lambda batches: _edges(batches, window), EDGES)
    spread = edges.groupBy("kmer").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    return edges.join(spread.where("low < high").select("kmer"), "kmer", "left_semi")


def _merged_edges(shared: DataFrame) -> DataFrame:
    """``kmer, edge, first, goes_on``: the graph, with whether an edge ends without a branch."""
    low, high = F.min("before").alias("low"), F.max("before").alias("high")
    merged = shared.groupBy("kmer", "edge").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), low, high)
    merged = reliable_checkpoint(merged)
    # An edge that only ever follows one other, and as often as that occurs, is its only way on.
    after = merged.where("low = high and low <> 0").groupBy(F.col("low").alias("edge")).agg(F.max("n").alias("next"))
    goes_on = F.coalesce(F.col("next") == F.col("n"), F.lit(False)).alias("goes_on")
    return merged.join(after, "edge", "left").select("kmer", "edge", "first", goes_on)


def _paths(walks: DataFrame, window: int) -> DataFrame:
    """``key, start, end`` of each path in each text."""
    earlier = Window.partitionBy("key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    path = F.coalesce(F.sum(F.expr("if(goes_on, 0, 1)")).over(earlier), F.lit(0))
    ends = F.max(F.col("start") + F.col("windows") + window - 1).alias("end")
    return walks.withColumn("path", path).groupBy("key", "path").agg(F.min("start").alias("start"), ends).drop("path")


def _partial_repeats(texts: DataFrame, sources: DataFrame, window: int) -> DataFrame:
    """Single windows of the first document of each edge that an even earlier one has."""
    forks = sources.groupBy("kmer").agg(F.min("edge").alias("low"), F.max("edge").alias("high"), F.count("*").alias("n"))
    wanted = _meet(sources, forks.where("low <> high").select("kmer", "n"), ["kmer"])
    wanted = wanted.groupBy("key").agg(F.collect_set(F.struct("start", "windows", "kmer")).alias("w"))
    found = texts.select("doc_id", "text", "__key").join(wanted, F.col("__key") == F.col("key")).select(
        "doc_id", "key", "text", F.col("w.start").alias("starts"), F.col("w.windows").alias("windows"), "w.kmer"
    )
    single = reliable_checkpoint(found.mapInArrow(lambda batches: _windows(batches, window), WINDOWS))
    earliest = single.groupBy("kmer", "hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    earliest = earliest.where("first < last").drop("last")
    return _meet(single, earliest, ["kmer", "hash"]).where("first < doc_id").select("key", "start")


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x


def _edges(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    size = max(1, window // 2)
    for batch in batches:
        ids, keys = (batch.column(i).to_numpy() for i in (0, 1))
        for first, part in chunks(batch.column(2)):
            words = find_words(part)
            at, many = runs_of(words, window)
            if not len(at):
                continue
            spans = SpanHash(word_hashes(words))
            kmers = np.arange(len(words.starts) - size + 1)
            # K-mers that reach into the next text lie in no window of this one.
            named = _sliding_min(spans.of(kmers, kmers + size), window - size + 1)[at]
            text = np.repeat(np.arange(len(part)), many)
            new = np.flatnonzero((np.diff(named, prepend=named[:1]) != 0) | (np.diff(text, prepend=-1) != 0))
            windows = np.diff(np.append(new, len(at)))
            start, doc = at[new], text[new]
            edges = spans.of(start, start + windows + window - 1).view(np.int64)
            columns = [
                ids[first + doc],
                keys[first + doc],
                (start - words.bounds[doc]).astype(np.int32),
                windows.astype(np.int32),
                named[new].view(np.int64),
                edges,
                np.where(np.diff(doc, prepend=-1) == 0, np.roll(edges, 1), 0),
            ]
            names = ["doc_id", "key", "start", "windows", "kmer", "edge", "before"]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names)


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            doc, key, text, starts, many, kmers = (batch.column(i)[row] for i in range(6))
            spans = SpanHash(word_hashes(find_words([text.as_py().encode()])))
            starts, many, kmers = (c.values.to_numpy() for c in (starts, many, kmers))
            at = np.repeat(starts - np.cumsum(many) + many, many) + np.arange(many.sum())
            columns = [
                np.full(len(at), doc.as_py()),
                np.full(len(at), key.as_py()),
                at.astype(np.int32),
                np.repeat(kmers, many),
                spans.of(at, at + window).view(np.int64),
            ]
            names = ["doc_id", "key", "start", "kmer", "hash"]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names)


@F.arrow_udf(RESULT)
def _cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = []
    for text, first, last in zip(texts, starts, ends):
        text = text.as_py()
        words = (text or "").encode().split()
        kept = words
        if first.is_valid and len(first):
            edge = np.zeros(len(words) + 1, np.int64)
            np.add.at(edge, first.values.to_numpy(), 1)
            np.add.at(edge, last.values.to_numpy(), -1)
            kept = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
        joined = b" ".join(kept)
        same = len(kept) == len(words)
        digest = hashlib.sha256(joined).hexdigest()
        rows.append((len(words), len(words) - len(kept), text if same else joined.decode(), digest))
    names = ["n_words", "n_removed", "kept_text", "kept_sha256"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
    columns = zip(*rows) if rows else [[]] * 4
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
