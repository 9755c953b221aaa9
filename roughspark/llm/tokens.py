"""Words of many texts at once, as positions in one byte buffer, and their hashes.

Words are the longest runs of bytes other than the ASCII white space
characters (tab to carriage return, and space).  Everything is computed for a
chunk of texts together, with numpy, so the cost follows the bytes and not the
number of texts or words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Bytes of text that are handled together; a longer text is a chunk of its own.
CHUNK = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (
        11400714785074694791,
        14029467366897019727,
        1609587929392839161,
        9650029242287828579,
        2870177450012600261,
    )
)
# An odd factor and its inverse modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Words:
    """Words ``i`` of the texts: bytes ``starts[i]:ends[i]`` of ``data``; text ``t`` has words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, with the index of the first; a null text is empty."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts.cast(pa.binary())):
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= CHUNK:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def find_words(texts: list[bytes], lower: bool = False) -> Words:
    """The words of the texts; in ``data`` one space follows each word. ``lower`` maps A-Z to a-z."""
    joined = b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    word = ~_SPACE[data]
    after = np.concatenate(([False], word[:-1])) & ~word
    kept = np.where(word, data, np.uint8(32))[word | after]
    ends = np.flatnonzero(np.concatenate(([False], after))[1:][word | after])
    starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
    before = np.concatenate(([0], np.cumsum(after)))[text_ends]
    return Words(kept, starts, ends, np.concatenate(([0], before)))


def runs_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all runs of ``size`` words within a text, and how many runs each text has."""
    many = np.maximum(np.diff(words.bounds) - size + 1, 0)
    skipped = np.repeat(words.bounds[:-1] - np.concatenate(([0], np.cumsum(many)[:-1])), many)
    return np.arange(many.sum()) + skipped, many


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class SpanHash:
    """Hashes of any spans of a sequence of numbers; equal spans have equal hashes."""

    def __init__(self, values: np.ndarray):
        self.inverse = _powers(_INVERSE, len(values))
        terms = (values.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(values))[:-1]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return SpanHash(words.data).of(words.starts, words.ends)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of many slices of ``data``: short ones together, those of 32 bytes and more one by one."""
    size = ends - starts
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    four = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    h = np.uint64(seed) + _P5 + size.astype(np.uint64)
    at = starts.copy()
    for k in (8, 16, 24):
        m = np.flatnonzero(size >= k)
        lane = _turn(eight[at[m]] * _P2, 31) * _P1
        h[m] = _turn(h[m] ^ lane, 27) * _P1 + _P4
        at[m] += 8
    m = np.flatnonzero(size & 4)
    h[m] = _turn(h[m] ^ (four[at[m]].astype(np.uint64) * _P1), 23) * _P2 + _P3
    at[m] += 4
    for k in (1, 2, 3):
        m = np.flatnonzero((size & 3) >= k)
        h[m] = _turn(h[m] ^ (padded[at[m]].astype(np.uint64) * _P5), 11) * _P1
        at[m] += 1
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    h ^= h >> np.uint64(32)
    whole = data.tobytes()
    for i in np.flatnonzero(size >= 32).tolist():
        h[i] = xxhash.xxh64_intdigest(whole[starts[i] : ends[i]], seed)
    return h
