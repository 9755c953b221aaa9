"""Bounded samples of labelled rows, for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the row belongs to the fold that no model may learn from; never null."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows for each value of ``label``, or all if there are fewer.

    Rows are kept by a hash of ``key``, so the same rows give the same sample
    however they are partitioned.  A label has few values, such as languages; their
    counts are sent to every executor, so no rows are shuffled.
    """
    sizes = rows.groupBy(label).agg((F.lit(most) / F.count("*")).alias("_share"))
    share = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) / 1_000_000
    return rows.join(F.broadcast(sizes), label).where(share < F.col("_share")).drop("_share")


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``docs(doc_id, text)`` with their ``label``, 0 or 1: about ``most`` documents of each label.

    The labels are sampled first, so the sample, of bounded size, goes to the
    texts and no text is shuffled.  Other labels, repeated label rows, and
    labels without a document teach nothing.
    """
    known = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label")).distinct()
    chosen = bounded_sample(known, "doc_id", "label", most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
