"""Cosine similarity between attribute columns.

``cosine(i, j) = sum(x_i * x_j) / (sqrt(sum x_i^2) * sqrt(sum x_j^2))`` over all
rows, on raw values, uncentred.  All pairs need the Gram matrix ``X^T X``.
Each task multiplies its Arrow batches with numpy (``n x n`` doubles of
state, whatever the row count), emits one partial matrix, and Spark sums the
partial matrices with an ordinary aggregation.  The shuffle carries one
``n x n`` matrix per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_ATTRS = 64


def _single_product(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` with the multiplications in single precision."""
    most = np.abs(x).max(axis=0)
    scaled = (x / np.where(most > 0, most, 1)).astype(np.float32)
    return (scaled.T @ scaled).astype(np.float64) * np.outer(most, most)


def _gram_partials(n_attrs: int, single: bool):
    names = ["i"] + [f"c{j}" for j in range(n_attrs)]

    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_attrs, n_attrs))
        rows = 0
        for batch in batches:
            col = batch.column(0)
            if len(col) == 0:
                continue
            flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
            x = flat.reshape(-1, n_attrs)
            gram += _single_product(x) if single else x.T @ x
            rows += x.shape[0]
        if rows:
            cols = [pa.array(np.arange(n_attrs, dtype=np.int32))] + [pa.array(gram[:, j]) for j in range(n_attrs)]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return partials


def gram_matrix(table: DataFrame, n_attrs: int = N_ATTRS, single: bool = False) -> DataFrame:
    """``i, j, dot`` for all ``i <= j``: the summed products of the columns.

    Each task emits its partial matrix as ``n_attrs`` rows of ``n_attrs``
    sums; one grouping on the row index adds the partial matrices.  ``single``
    multiplies in single precision.
    """
    schema = "i int, " + ", ".join(f"c{j} double" for j in range(n_attrs))
    partial = table.select("features").mapInArrow(_gram_partials(n_attrs, single), schema)
    summed = partial.groupBy("i").agg(*[F.sum(f"c{j}").alias(f"c{j}") for j in range(n_attrs)])
    cells = summed.select("i", F.posexplode(F.array(*[F.col(f"c{j}") for j in range(n_attrs)])).alias("j", "dot"))
    return cells.select("i", F.col("j").cast("int").alias("j"), "dot").where(F.col("i") <= F.col("j"))


def cosines_from_gram(gram: DataFrame) -> DataFrame:
    """``i, j, cosine`` for ``i < j`` from a Gram table; zero-norm columns have no pairs."""
    norms = gram.where(F.col("i") == F.col("j")).select(
        F.col("i").alias("a"), F.sqrt("dot").alias("norm")
    ).where(F.col("norm") > 0)
    pairs = gram.where(F.col("i") < F.col("j"))
    ni = norms.select(F.col("a").alias("i"), F.col("norm").alias("ni"))
    nj = norms.select(F.col("a").alias("j"), F.col("norm").alias("nj"))
    return (
        pairs.join(F.broadcast(ni), "i")
        .join(F.broadcast(nj), "j")
        .select("i", "j", (F.col("dot") / (F.col("ni") * F.col("nj"))).alias("cosine"))
    )


def column_cosine(table: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """``i, j, cosine`` for every pair ``i < j`` of attribute columns with non-zero norms."""
    return cosines_from_gram(gram_matrix(table, n_attrs))


def similar_pairs(cosines: DataFrame, threshold: float) -> DataFrame:
    """Pairs with ``cosine >= threshold`` (signed and inclusive; NaN never qualifies)."""
    c = F.col("cosine")
    return cosines.where(c.isNotNull() & ~F.isnan(c) & (c >= F.lit(float(threshold))))


def approx_column_cosine(table: DataFrame, threshold: float, n_attrs: int = N_ATTRS) -> DataFrame:
    """Cosines of the pairs that reach ``threshold``, from products in single precision.

    All rows are used, at about half the arithmetic of ``column_cosine``.
    Every batch is scaled to at most 1 per column first, so nothing
    overflows, and batches are summed in double precision.  The rounding error
    of a cosine is at most about a batch's rows times 6e-8: 0.0006 for 10,000.
    """
    return similar_pairs(cosines_from_gram(gram_matrix(table, n_attrs, single=True)), threshold)
