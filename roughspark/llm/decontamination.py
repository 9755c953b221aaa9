"""Benchmark decontamination by winnowing.

Words are hashed in grams of ``GRAM`` words.  From each window of ``window``
words only the smallest gram hash is kept.  Two texts that share a window also
share its smallest hash, so comparing the kept hashes finds every document
that can contain a benchmark window, at a fraction of the cost of comparing all
positions.  Hits are then extended: where a document's window has a matching
hash, the words of the whole window are compared.

An item of fewer than ``window`` words has no window to winnow.  All its words
are compared with each run of as many words in the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roughspark.session import reliable_checkpoint

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 5
# Benchmark rows that are sent to every executor at most, about 100 bytes each.
MOST_BROADCAST = 200_000


def words_of(text: Column) -> Column:
    """Words of letters, digits and characters beyond ASCII, with A-Z as a-z; null has none."""
    # ``lower`` changes other letters too, so it serves texts of ASCII characters only.
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Add ``n_hit`` and ``item_ids`` to ``docs(doc_id, text, ...)``, from ``items(item_id, text)``.

    ``n_hit`` counts the document's words inside any occurrence of a window of
    an item; ``item_ids`` lists those items in string order.  Null texts have
    no words.  Columns of the added names are replaced.
    """
    docs = docs.drop("n_hit", "item_ids")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    benchmark = reliable_checkpoint(items.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("w")))
    hits = _winnowed_hits(keyed, benchmark.where(F.size("w") >= window), window)
    short = benchmark.where((F.size("w") > 0) & (F.size("w") < window))
    # At most window - 1 numbers.
    for size in sorted(r[0] for r in short.select(F.size("w")).distinct().collect()):
        every = keyed.select("doc_id", "text_key", words_of(F.col("text")).alias("w")).where(F.size("w") >= size)
        runs = _runs(every, F.expr(f"sequence(1, size(w) - {size - 1})"), size)
        hits = hits.union(_same_words(runs, _runs(short.where(F.size("w") == size), F.array(F.lit(1)), size), size))
    places = F.flatten(F.collect_set(F.expr("sequence(start, start + size - 1)")))
    found = hits.groupBy("doc_id", "text_key").agg(
        F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
    )
    found = found.withColumnsRenamed({"doc_id": "__id", "text_key": "__key"})
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key"))
    nothing = {"n_hit": F.coalesce("n_hit", F.lit(0)), "item_ids": F.coalesce("item_ids", F.array().cast("array<string>"))}
    return docs.join(found, same, "left").withColumns(nothing).drop("__id", "__key")


def _winnowed_hits(keyed: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``(doc_id, text_key, start, size, items)`` for each window of a document that is one of an item."""
    kept = items.select(F.explode(F.array_distinct(_smallest(F.col("w"), window))).alias("hash")).distinct()
    prints = keyed.select(
        "doc_id", "text_key", F.explode(F.array_distinct(_smallest(words_of(F.col("text")), window))).alias("hash")
    )
    matched = prints.join(_small(kept), "hash").groupBy("doc_id", "text_key").agg(F.collect_set("hash").alias("found"))
    matched = matched.withColumnsRenamed({"doc_id": "__id", "text_key": "__key"})
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("text_key") == F.col("__key"))
    near = keyed.join(matched, same).select("doc_id", "text_key", "found", words_of(F.col("text")).alias("w"))
    near = near.withColumn("h", _smallest(F.col("w"), window))
    starts = F.expr("filter(transform(h, (x, i) -> if(array_contains(found, x), i + 1, 0)), i -> i > 0)")
    every = F.expr(f"sequence(1, size(w) - {window - 1})")
    return _same_words(_runs(near, starts, window), _runs(items, every, window), window)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also where the body uses it for each element of an array."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _smallest(words: Column, window: int) -> Column:
    """The smallest gram hash of each window; empty for fewer words."""
    grams = window - GRAM + 1

    def minima(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - grams), lambda i: F.least(*[h[i + k] for k in range(grams)]))

    def hashed(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - GRAM), lambda i: F.xxhash64(*[w[i + k] for k in range(GRAM)])
        )

    def of_words(w: Column) -> Column:
        minima_of = _let(_let(F.transform(w, lambda x: F.xxhash64(x)), hashed), minima)
        return F.when(F.size(w) >= window, minima_of).otherwise(F.array().cast("array<bigint>"))

    return _let(words, of_words)


def _runs(rows: DataFrame, starts: Column, size: int) -> DataFrame:
    """One row for each start, with the words from there on."""
    runs = _let(F.col("w"), lambda w: F.transform(starts, lambda i: F.struct(i.alias("start"), _joined(w, i, size))))
    return rows.withColumn("run", F.explode(runs)).select("*", "run.*").drop("w", "h", "found", "run")


def _joined(words: Column, start: Column, size: int) -> Column:
    return F.concat_ws(" ", *[words[start + (k - 1)] for k in range(size)]).alias("words")


def _same_words(runs: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    known = windows.groupBy("words").agg(F.collect_set("item").alias("items"))
    met = runs.join(_small(known), "words")
    return met.select("doc_id", "text_key", "start", F.lit(size).alias("size"), "items").distinct()


def _small(table: DataFrame) -> DataFrame:
    """The table, to be broadcast if it is counted to be small; otherwise it is joined by a shuffle."""
    table = reliable_checkpoint(table)
    return F.broadcast(table) if table.count() <= MOST_BROADCAST else table
