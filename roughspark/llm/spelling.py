"""Spelling variants: words one edit apart, found by pivotal bigrams.

Each word ranks its bigrams from rare to frequent.  One edit changes at most
two of them, so the three rarest are the word's *prefix*, and of these two that
do not overlap are its *pivots*: one edit can change only one of the two.  The
other pivot is then still in the prefix of the edited word, or the other way
round, so it is enough to look up pivots among prefixes.

An unchanged bigram also says where things are.  The edit lies either before or
behind it; the other side is unchanged and so keeps its position.  Of the side
with the edit, one half is unchanged as well.  The look-up key is the bigram
with both unchanged parts, so few words meet that are not variants.  Every pair
that meets is verified by its edit distance.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughspark.session import reliable_checkpoint

# Distinct words that a task counts before it hands them on.
HELD_WORDS = 500_000
# Bigrams are counted in this many cells, whatever the alphabet.
CELLS = 1 << 14
# Letters of Latin-1 as the tokenizer's table: A-Z in lower case, other characters as spaces.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


def count_words(docs: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """``(word, n)`` for the words of all texts of ``docs(text, ...)``.

    Words are the longest runs of the letters A-Z, a-z and U+00C0 to U+00FF;
    only A-Z are put in lower case.  Words under ``shortest`` letters or with
    fewer than ``least`` occurrences in all texts together are left out.  A
    null text has no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    found.update(text.as_py().encode("latin-1", "replace").translate(_LETTERS).split())
                    if len(found) > HELD_WORDS:
                        yield counted(found)
                        found.clear()
        yield counted(found)

    def counted(found: Counter) -> pa.RecordBatch:
        kept = {w: n for w, n in found.items() if len(w) >= shortest}
        words = pa.array([w.decode("latin-1") for w in kept], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(kept.values(), pa.int64())], ["word", "n"])

    parts = docs.select("text").mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """The near words and the usual form of each word of ``words(word, n)``.

    ``word`` is unique, not null and has at least four characters; ``n`` is at
    least 1.  Two words are near if one inserted, deleted or replaced character
    turns one into the other.

    Returns ``(word, n, n_near, form, form_n, root)``: the number of near
    words; the near word of largest ``n`` (of equal ones the first in character
    order) if it occurs at least ``factor`` times as often as the word, else
    null; its ``n``; and the last word that forms lead to, or the word itself.
    """
    if factor < 2:
        raise ValueError("a usual form must be at least twice as frequent, or forms could lead in circles")
    words = reliable_checkpoint(words.select("word", "n"))
    # Each pair counts for both of its words. The least entry has the most occurrences.
    sides = F.expr("array(struct(word, -other_n as less, other as form), struct(other as word, -n as less, word as form))")
    near = near_words(words).select(F.inline(sides)).groupBy("word")
    near = near.agg(F.count("*").alias("n_near"), F.min(F.struct("less", "form")).alias("best"))
    usual = F.col("n") * factor <= -F.col("best.less")
    found = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    found = reliable_checkpoint(found)
    roots = _roots(found, factor)
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(found: DataFrame, factor: int) -> DataFrame:
    """``(word, root)`` for words with a form; each round doubles the steps that are followed."""
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    least, most = found.agg(F.min("n"), F.max("n")).first()
    # Each step leads to a word that is ``factor`` times as frequent, so no way is longer than this.
    steps = math.ceil(math.log((most or 1) / (least or 1), factor)) + 1
    for _ in range(math.ceil(math.log2(steps))):
        links = reliable_checkpoint(links)
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return links


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)``: each pair of near words once, with ``word < other``."""
    cells = _bigram_cells(words)

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs: dict[str, tuple[int, str]] = {}

        def cost(gram: str) -> tuple[int, str]:
            if gram not in costs:
                costs[gram] = cells.get(zlib.crc32(gram.encode()) % CELLS, 0), gram
            return costs[gram]

        for batch in batches:
            keys = []
            for word in batch.column(0).to_pylist():
                prefix = rare_bigrams(word, cost)
                pivots = choose_pivots(prefix)
                keys.append([sorted({k for _, at in grams for k in keys_of(word, at)}) for grams in (pivots, prefix)])
            lists = [pa.array([k[i] for k in keys], pa.list_(pa.int64())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], ["word", "n", "pivots", "prefix"])

    keyed = reliable_checkpoint(words.mapInArrow(with_keys, "word string, n long, pivots array<long>, prefix array<long>"))
    pivots = keyed.select("word", "n", F.explode("pivots").alias("key"))
    others = keyed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode("prefix").alias("key"))
    near = pivots.join(others, "key").where((F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
    a, b = F.struct("word", "n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"))
    pairs = near.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    return pairs.select("a.word", "a.n", F.col("b.word").alias("other"), F.col("b.n").alias("other_n"))


def _bigram_cells(words: DataFrame) -> dict[int, int]:
    """In how many words the bigrams of each cell occur; at most ``CELLS`` entries."""
    places = F.sequence(F.lit(1), F.char_length("word") - 1)
    grams = F.array_distinct(F.transform(places, lambda i: F.substring(F.col("word"), i, F.lit(2))))
    cell = (F.crc32(F.col("gram").cast("binary")) % CELLS).alias("cell")
    counted = words.select(F.explode(grams).alias("gram")).groupBy("gram").count()
    return dict(map(tuple, counted.groupBy(cell).agg(F.sum("count")).collect()))


def rare_bigrams(word: str, cost) -> list[tuple[tuple[int, str], int]]:
    """``(cost, place)`` of the three rarest bigrams, and of those equal to the last of them."""
    grams = sorted((cost(word[i : i + 2]), i) for i in range(len(word) - 1))
    return [g for g in grams if g[0] <= grams[2][0]]


def choose_pivots(prefix: list[tuple[tuple[int, str], int]]) -> tuple:
    """The two bigrams of least total cost that do not overlap.

    Goes through the bigrams by place and keeps the cheapest one that ends
    before the current one, so each bigram is looked at once.
    """
    grams = sorted(prefix, key=lambda g: g[1])
    best, first, behind = None, None, 0
    for gram in grams:
        while grams[behind][1] + 2 <= gram[1]:
            first = min(first or grams[behind], grams[behind])
            behind += 1
        if first and (best is None or first[0][0] + gram[0][0] < best[0]):
            best = first[0][0] + gram[0][0], first, gram
    return best[1:]


def keys_of(word: str, at: int) -> Iterator[int]:
    """Keys that two near words share if the bigram at ``at`` is unchanged between them.

    ``left`` and ``right`` are the lengths beside the bigram.  Near words may
    differ by one in the length of the changed side; both use the smaller one.
    """
    end = at + 2
    left, right = at, len(word) - end
    for size in {right, max(right - 1, 0)}:
        half = size // 2
        yield _key("a", size, word[: end + half], at)
        yield _key("b", size, word[:end] + word[len(word) - size + half :], at)
    for size in {left, max(left - 1, 0)}:
        half = size // 2
        yield _key("c", size, word[at - half :], right)
        yield _key("d", size, word[: size - half] + word[at:], right)


def _key(kind: str, size: int, text: str, kept: int) -> int:
    """A signed 64-bit number; ``kept`` is the length of the unchanged side, which places the bigram."""
    return xxhash.xxh64_intdigest(f"{kind}{size},{kept},{text}".encode()) - (1 << 63)
