"""Ranked word search over all documents: exact inner products, pruned by ball trees.

The score of a document for a query is an inner product: one side counts the
query's terms, the other holds the document's weight for each term.  Documents
become sparse vectors over the terms of the queries, since no other term can
score.  Tasks build ball trees over their vectors.  A ball is a centroid ``c``
with a radius ``r``, and no document in it scores more than ``q.c + |q| r``.
Each query visits balls from the highest bound down and stops at the first
that cannot reach the worst of its best documents so far.  Bounds are floating
sums, rounded up by far more than their error; scores are whole numbers.

The best documents of all tasks are ranked at the end.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from roughspark.session import reliable_checkpoint

# Distinct terms of the queries that are searched together.
TERMS = 20_000
# A tree holds at most this many documents, and about this many weights.
TREE_DOCS, TREE_WEIGHTS = 4_096, 1_000_000
LEAF = 64
# ASCII letters in lower case, digits, and all bytes of other characters; anything else parts terms.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters, digits and all other characters from U+0080 on."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def search(docs: DataFrame, queries: DataFrame, best: int = 20) -> DataFrame:
    """The ``best`` documents of ``docs(doc_id, text)`` for each row of ``queries(item_id, text)``.

    Returns ``(item_id, rank, doc_id, score)`` with ``rank`` from 1.  Only
    documents with a score above 0 are returned; equal scores rank by
    ascending ``doc_id``, null last.  Repeated document rows are ranked one by
    one, and repeated query rows are answered one by one.  A null text has no
    terms.  Queries are read in blocks of about ``TERMS`` terms; all documents
    are searched for each block.
    """
    kinds = (queries.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString())
    found = docs.sparkSession.createDataFrame([], f"item_id {kinds[0]}, rank int, doc_id {kinds[1]}, score long")
    for block in _blocks(queries.select("item_id", "text").toLocalIterator()):
        found = found.union(_search_block(docs.select("doc_id", "text"), block, kinds, best))
    return found


def _blocks(rows: Iterator[Row]) -> Iterator[list[tuple[object, Counter]]]:
    block, terms = [], set()
    for row in rows:
        block.append((row.item_id, Counter(terms_of(row.text))))
        terms.update(block[-1][1])
        if len(terms) >= TERMS:
            yield block
            block, terms = [], set()
    if terms:
        yield block


def _search_block(docs: DataFrame, block: list[tuple[object, Counter]], kinds: tuple[str, str], best: int) -> DataFrame:
    places = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in block))))}
    vectors = reliable_checkpoint(_term_counts(docs, places, kinds[1]))
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    weights = np.zeros(len(places), np.int64)
    # One row at most for each term of the block.
    for term, holders in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    asked = [(np.array([places[t] for t in terms], int), np.array(list(terms.values()), int)) for _, terms in block]

    def search_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [[] for _ in block]
        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_ids, vectors_ in trees_of(batch, weights, n_docs, n_terms):
                search_tree(Ball(vectors_, np.arange(len(doc_ids))), doc_ids, asked, top, best)
        rows = [(i, doc_id, -less) for i, found in enumerate(top) for less, _, doc_id in found]
        if rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), id_type, pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    found = vectors.where("size(terms) > 0").mapInArrow(search_task, f"query int, doc_id {kinds[1]}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = docs.sparkSession.createDataFrame([(i, q[0]) for i, q in enumerate(block)], f"query int, item_id {kinds[0]}")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def _term_counts(docs: DataFrame, places: dict[bytes, int], kind: str) -> DataFrame:
    """``(doc_id, n, terms, counts)``: the number of all terms, and the terms in ``places`` with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                known = Counter(map(places.get, words))
                known.pop(None, None)
                sizes.append(len(words))
                terms.append(list(known))
                counts.append(list(known.values()))
            lists = [pa.array(c, pa.list_(pa.int32())) for c in (terms, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"]
            )

    return docs.mapInArrow(count, f"doc_id {kind}, n long, terms array<int>, counts array<int>")


class Vectors:
    """Sparse rows: row ``i`` has ``values[ends[i] - sizes[i] : ends[i]]`` in the dimensions ``places``."""

    def __init__(self, sizes: np.ndarray, places: np.ndarray, values: np.ndarray, dimensions: int):
        self.sizes, self.places, self.values, self.dimensions = sizes, places, values, dimensions
        self.starts = np.cumsum(sizes) - sizes

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = self.sizes[rows]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes)
        return Vectors(sizes, self.places[at], self.values[at], self.dimensions)

    def dot(self, other: np.ndarray) -> np.ndarray:
        """The inner product of each row with ``other``; no row is empty."""
        return np.add.reduceat(self.values * other[self.places], self.starts)

    def distances(self, other: np.ndarray) -> np.ndarray:
        """Squared distances to ``other``."""
        values = self.values.astype(float)
        squares = np.add.reduceat(values * (values - 2 * other[self.places]), self.starts)
        return np.maximum(squares + other @ other, 0)

    def dense(self, row: int) -> np.ndarray:
        out = np.zeros(self.dimensions)
        part = slice(self.starts[row], self.starts[row] + self.sizes[row])
        out[self.places[part]] = self.values[part]
        return out


class Ball:
    """A node of a ball tree over ``vectors``; ``rows`` are their numbers in the tree's whole table."""

    def __init__(self, vectors: Vectors, rows: np.ndarray):
        self.rows = rows
        self.centre = np.bincount(vectors.places, vectors.values, vectors.dimensions) / len(rows)
        far = vectors.distances(self.centre)
        self.radius = math.sqrt(far.max())
        self.parts = []
        self.vectors = vectors
        if len(rows) > LEAF:
            # Split between two documents that lie far apart, half of the rows to each side.
            one = vectors.distances(vectors.dense(int(far.argmax())))
            other = vectors.distances(vectors.dense(int(one.argmax())))
            order = np.argsort(one - other, kind="stable")
            self.parts = [Ball(vectors.take(half), rows[half]) for half in np.array_split(order, 2)]
            self.vectors = None

    def nodes(self) -> Iterator[Ball]:
        yield self
        for part in self.parts:
            yield from part.nodes()


def trees_of(batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int) -> Iterator[tuple[list, Vectors]]:
    """The documents of a batch in groups for one tree each, with their weight for each term."""
    _, n, terms, counts = (c.to_numpy(zero_copy_only=False) if i < 2 else c for i, c in enumerate(batch.columns))
    sizes = terms.value_lengths().to_numpy().astype(np.int64)
    places, tf = (c.flatten().to_numpy().astype(np.int64) for c in (terms, counts))
    # Long documents count their terms less: 100 is a document of average length.
    length = np.repeat(100 - 25 + 25 * n.astype(np.int64) * n_docs // n_terms, sizes)
    values = weights[places] * (1_000_000_000 * tf // (1000 * tf + 12 * length))
    every = Vectors(sizes, places, values, len(weights))
    group = np.maximum(np.arange(len(sizes)) // TREE_DOCS, np.cumsum(sizes) // TREE_WEIGHTS)
    doc_ids = batch.column(0).to_pylist()
    for g in np.unique(group):
        rows = np.flatnonzero(group == g)
        yield [doc_ids[i] for i in rows.tolist()], every.take(rows)


def search_tree(tree: Ball, doc_ids: list, asked: list[tuple], top: list[list[tuple]], best: int) -> None:
    """Bring ``top``, the best ``(-score, no id, id)`` of each query in order, up to date with the tree's documents."""
    nodes = list(tree.nodes())
    number = {id(node): i for i, node in enumerate(nodes)}
    centres, radii = np.stack([node.centre for node in nodes]), np.array([node.radius for node in nodes])
    for (places, counts), found in zip(asked, top):
        bound = centres[:, places] @ counts.astype(float) + radii * math.sqrt(counts @ counts)
        # Far more than the rounding of sums of this many positive numbers.
        bound = (bound * (1 + 1e-6) + 1).tolist()
        query = np.zeros(centres.shape[1], np.int64)
        query[places] = counts
        open_balls = [(-bound[0], 0)]
        while open_balls:
            less, at = heapq.heappop(open_balls)
            worst = -found[-1][0] if len(found) == best else 1
            if -less < worst:
                break
            node = nodes[at]
            for part in node.parts:
                heapq.heappush(open_balls, (-bound[number[id(part)]], number[id(part)]))
            if node.vectors is not None:
                scores = node.vectors.dot(query)
                for i in np.flatnonzero(scores >= worst).tolist():
                    doc_id = doc_ids[node.rows[i]]
                    found.append((-int(scores[i]), doc_id is None, doc_id))
                found.sort()
                del found[best:]
