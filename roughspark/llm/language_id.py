"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with up to three preceding bytes.
The code length of a byte is taken from its longest context that was followed
by this byte; each context left on the way costs its escape.  The counts stay
as they were learnt.  The language whose tree codes the whole text in the
fewest bits is the prediction.  A-Z are read as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roughspark.llm.samples import bounded_sample

# Bytes of a context.
ORDER = 3
PREDICTION = "lang_pred string, score double"


@dataclass
class ContextTrees:
    """For strings of 1 to ``ORDER + 1`` bytes: code length of the last byte, and escape cost of the string, by language."""

    languages: list[str]
    strings: list[np.ndarray]
    bits: list[np.ndarray]
    escapes: list[np.ndarray]
    # Escape cost of the empty context.
    root: np.ndarray

    def lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language needs for the text."""
        codes, counts = np.unique(byte_strings(text, ORDER + 1), return_counts=True)
        total = np.zeros(len(self.languages))
        for size in range(ORDER + 1, 0, -1):
            known = self.strings[size - 1]
            at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            seen = known[at] == codes
            total += counts[seen] @ self.bits[size - 1][at[seen]]
            codes, counts = codes[~seen], counts[~seen]
            if size > 1 and len(codes):
                contexts = self.strings[size - 2]
                at = np.minimum(np.searchsorted(contexts, codes >> 8), len(contexts) - 1)
                left = contexts[at] == codes >> 8
                total += counts[left] @ self.escapes[size - 2][at[left]]
            codes = codes & ((1 << 8 * (size - 1)) - 1)
        # Bytes that no language has seen.
        return total + (8 + self.root) * counts.sum()


def byte_strings(text: bytes, size: int) -> np.ndarray:
    """The last ``size`` bytes up to each byte of the text, as numbers; spaces precede it."""
    data = np.frombuffer(b" " * (size - 1) + text.lower(), np.uint8).astype(np.uint32)
    out = np.zeros(len(data) - size + 1, np.uint32)
    for i in range(size):
        out = (out << np.uint32(8)) | data[i : i + len(out)]
    return out


def fit(docs: DataFrame, per_language: int = 2000) -> ContextTrees:
    """Learn trees from ``docs(doc_id, text, lang)``, about ``per_language`` whole texts for each language.

    Rows with a null text or language teach nothing; without any other row
    there are no trees.  The tables of counts that the driver gets are bounded
    by the sample.
    """
    usable = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sample = bounded_sample(usable, "doc_id", "lang", per_language).select("lang", "text")
    counts = sample.mapInArrow(_count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n"))
    table = counts.toArrow()
    languages = sorted(set(table.column(0).to_pylist()))
    if not languages:
        return ContextTrees([], [], [], [], np.zeros(0))
    lang = np.array([languages.index(x) for x in languages])[
        np.searchsorted(languages, table.column(0).to_numpy(zero_copy_only=False).astype(str))
    ]
    return build(languages, lang, table.column(1).to_numpy().astype(np.uint32), table.column(2).to_numpy())


def build(languages: list[str], lang: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> ContextTrees:
    """Trees from the counts of the longest strings."""
    trees = ContextTrees(languages, [], [], [], np.zeros(len(languages)))
    tables = []
    for size in range(1, ORDER + 2):
        strings, at = np.unique(codes & np.uint32((1 << 8 * size) - 1), return_inverse=True)
        table = np.zeros((len(strings), len(languages)))
        np.add.at(table, (at, lang), counts)
        tables.append(table)
        trees.strings.append(strings)
    for size, (strings, table) in enumerate(zip(trees.strings, tables), 1):
        contexts, at = np.unique(strings >> np.uint32(8), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, at, table)
        np.add.at(kinds, at, table > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
            own = -np.log2(table / (total + kinds)[at])
        if size == 1:
            shorter = np.full(table.shape, 8.0)
            trees.root = escape[0]
        else:
            suffix = np.searchsorted(trees.strings[size - 2], strings & np.uint32((1 << 8 * (size - 1)) - 1))
            shorter = trees.bits[size - 2][suffix]
            spread = np.zeros((len(trees.strings[size - 2]), len(languages)))
            # A context that only ends texts was never followed by anything.
            place = np.minimum(np.searchsorted(trees.strings[size - 2], contexts), len(spread) - 1)
            known = trees.strings[size - 2][place] == contexts
            spread[place[known]] = escape[known]
            trees.escapes.append(spread)
        trees.bits.append(np.where(table > 0, own, escape[at] + shorter))
    return trees


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts.setdefault(lang, []).append(byte_strings(text.encode(), ORDER + 1))
        for lang, found in texts.items():
            codes, n = np.unique(np.concatenate(found), return_counts=True)
            columns = [pa.array([lang] * len(codes)), pa.array(codes.astype(np.int64)), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "code", "n"])


def identify(text: Column, trees: ContextTrees) -> Column:
    """``lang_pred`` and ``score`` (the language's posterior probability) of each whole text.

    A null text and one without a letter are ``und`` with score 0.  Of
    languages with equal code lengths the first in alphabetical order wins.
    If no language was learnt, other texts have a null language and score 0.
    """

    @F.arrow_udf(PREDICTION)
    def of_texts(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for text in texts.cast(pa.binary()):
            bits = trees.lengths(text.as_py() or b"")
            names.append(trees.languages[int(bits.argmin())])
            scores.append(1 / np.exp2(bits.min() - bits).sum())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    nothing = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    unknown = F.struct(F.lit(None).cast("string").alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), of_texts(text) if trees.languages else unknown).otherwise(nothing)
