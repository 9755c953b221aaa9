"""Pack tokenized documents into windows of equal size, by multiway differencing.

A document that is longer than a window fills whole windows first.  What is
left of it, and every shorter document, is cut into pieces of a quarter of a
window at most.  Pieces are dealt out over a number of windows by the
Karmarkar-Karp method: each piece starts as a partition of its own, with one
filled window and the others empty, and the two most uneven partitions are
merged again and again, the fullest window of one with the emptiest of the
other, until one partition is left.  Its windows are nearly equal.  If one of
them exceeds the capacity, the pieces are dealt out anew over one window more.

Each task packs its own documents in groups of bounded size, so nothing is
shuffled and a lost task is repeated alone.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Windows that are filled together.
GROUP = 256
# Tokens that a group leaves free in each window on average, so that near-equal windows fit.
FREE = 2
# Pieces are at most this part of a window.
PARTS = 4
# Rows that a task returns at once.
ROWS = 2_000

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# How byte-level vocabularies write bytes that are no visible character: as the characters from U+0100 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a ``tokenizers`` JSON file whose ids follow the order of its merges.

    The file's vocabulary is handed to ``tiktoken``, which gives the same ids
    several times faster.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    hidden = [b for b in range(256) if b not in set(VISIBLE)]
    byte_of = {chr(b): b for b in VISIBLE} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut ``docs(doc_id, text, ...)`` into pieces and place them in sequences of at most ``window`` tokens.

    ``tokenizer`` is a byte-level BPE file that every executor can read; by
    default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.  ``end_id``
    is added to each document, so a null or empty text is one token.  Rows with
    a null or repeated ``doc_id`` are documents like any other.  No documents
    give no rows.

    Returns one row for each piece: ``doc_id``, ``start`` and ``length`` in the
    document, ``ids`` (32-bit little-endian), ``doc_tokens`` (the document's
    length), ``sequence_id`` and ``offset`` in the sequence.  Pieces of a
    sequence follow each other without a gap.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        sequence = TaskContext.get().partitionId() << 40
        rows, loose, held = [], [], 0
        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                whole = len(ids) // window * window
                for start in range(0, whole, window):
                    rows.append((doc_id, start, ids[start : start + window].tobytes(), len(ids), sequence, 0))
                    sequence += 1
                for start, end in cut(whole, len(ids), window // PARTS):
                    if held + end - start > GROUP * (window - FREE):
                        sequence = place(loose, window, sequence, rows)
                        loose, held = [], 0
                    loose.append((doc_id, start, ids[start:end].tobytes(), len(ids)))
                    held += end - start
                while len(rows) >= ROWS:
                    yield to_batch(rows[:ROWS], id_type)
                    del rows[:ROWS]
        if loose:
            place(loose, window, sequence, rows)
        if rows:
            yield to_batch(rows, id_type)

    return docs.mapInArrow(pack_task, f"doc_id {kind}, {PIECES}")


def cut(start: int, end: int, most: int) -> Iterator[tuple[int, int]]:
    """Split ``start:end`` into as few near-equal pieces as possible of ``most`` tokens at most."""
    many = -(-(end - start) // most)
    for i in range(many):
        yield start + (end - start) * i // many, start + (end - start) * (i + 1) // many


def place(loose: list[tuple], window: int, sequence: int, rows: list[tuple]) -> int:
    """Append the pieces to ``rows`` with their places in new sequences; returns the next free sequence."""
    sizes = np.array([len(ids) // 4 for _, _, ids, _ in loose])
    windows = fill_windows(sizes, window)
    filled = [0] * (int(windows.max()) + 1)
    for i in np.argsort(windows, kind="stable").tolist():
        doc_id, start, ids, total = loose[i]
        rows.append((doc_id, start, ids, total, sequence + int(windows[i]), filled[windows[i]]))
        filled[windows[i]] += len(ids) // 4
    return sequence + len(filled)


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece: as few near-equal windows as differencing can keep within ``capacity``."""
    many = -(-int(sizes.sum()) // capacity)
    while True:
        windows = difference(sizes, many)
        if np.bincount(windows, sizes).max() <= capacity:
            return windows
        many += 1


def difference(sizes: np.ndarray, many: int) -> np.ndarray:
    """Karmarkar-Karp differencing of ``sizes`` into ``many`` parts; returns the part of each size."""
    # A partition is its sums, fullest first; merges keep which window of each side went where.
    heap, merges = [], []
    for i, size in enumerate(sizes.tolist()):
        sums = np.zeros(many, np.int64)
        sums[0] = size
        heap.append((-size if many > 1 else 0, i, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, sums = heapq.heappop(heap)
        _, b, others = heap[0]
        sums = sums + others[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heapreplace(heap, (int(sums[-1] - sums[0]), len(sizes) + len(merges), sums))
        merges.append((a, b, order))
    # Undo the merges from the last to the first, handing the final windows down to the pieces.
    final = {len(sizes) + len(merges) - 1: np.arange(many)}
    for i in range(len(merges) - 1, -1, -1):
        a, b, order = merges[i]
        places = final.pop(len(sizes) + i)
        final[a], final[b] = np.empty_like(places), np.empty_like(places)
        final[a][order] = places
        final[b][many - 1 - order] = places
    return np.array([final[i][0] for i in range(len(sizes))])


def to_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    doc_ids, starts, ids, totals, sequences, offsets = zip(*rows)
    columns = {
        "doc_id": pa.array(doc_ids, id_type),
        "start": pa.array(starts, pa.int64()),
        "length": pa.array([len(i) // 4 for i in ids], pa.int64()),
        "ids": pa.array(ids, pa.binary()),
        "doc_tokens": pa.array(totals, pa.int64()),
        "sequence_id": pa.array(sequences, pa.int64()),
        "offset": pa.array(offsets, pa.int64()),
    }
    return pa.RecordBatch.from_pydict(columns)
