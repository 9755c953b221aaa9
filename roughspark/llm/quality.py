"""Text quality by a factorisation machine.

A text is described by the shares of its words that fall into hashed buckets,
by statistics of its structure, and by its length.  The machine adds a weight
for each feature and, for each pair of features, the product of their values
and of their low-rank vectors.  The sum over all pairs is taken in linear time:
half the difference between the squared sum and the sum of squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roughspark.llm.samples import labelled_sample
from roughspark.llm.tokens import chunks, find_words, word_hashes

BUCKETS = 256
RANK = 8
STEPS = 600


@dataclass
class FactorisationMachine:
    center: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        x = np.clip((features - self.center) / self.scale, -5, 5)
        return _sigmoid(self.bias + x @ self.weights + _pairs(x, self.factors)[0])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _pairs(x: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum over all pairs of features, and the rows' summed factors."""
    sums = x @ factors
    return 0.5 * (sums**2 - (x**2) @ (factors**2)).sum(axis=1), sums


def features(texts: list[bytes]) -> np.ndarray:
    """One row for each text: structure statistics, then the shares of its words by bucket."""
    words = find_words(texts)
    n = np.diff(words.bounds)
    text = np.repeat(np.arange(len(texts)), n)
    hashes = word_hashes(words)
    buckets = np.bincount(text * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64), minlength=len(texts) * BUCKETS)
    some = np.maximum(n, 1)
    # How many different words there are, and how often words follow themselves.
    order = np.lexsort((hashes, text))
    first = np.diff(hashes[order], prepend=np.uint64(0)) != 0
    first |= np.diff(text[order], prepend=-1) != 0
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts) + b" ", np.uint8)
    edges = np.concatenate(([0], np.cumsum(size)))

    def share(low: int, high: int) -> np.ndarray:
        inside = np.concatenate(([0], np.cumsum((data >= low) & (data <= high))))
        return np.diff(inside[edges]) / np.maximum(size, 1)

    columns = [
        np.log1p(size),
        np.log1p(n),
        size / some,
        np.bincount(text[order][first], minlength=len(texts)) / some,
        np.bincount(text[again], minlength=len(texts)) / some,
        share(10, 10),
        share(33, 47) + share(58, 64) + share(91, 96) + share(123, 126),
        share(44, 46),
        share(48, 57),
        share(65, 90),
        share(97, 122),
        share(128, 255),
    ]
    return np.column_stack([*columns, np.sqrt(buckets.reshape(len(texts), BUCKETS) / some[:, None])])


def fit(docs: DataFrame, labels: DataFrame, most: int = 3000) -> FactorisationMachine:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, label)``: about ``most`` whole texts of each label, 0 and 1.

    Rows without a label teach nothing; a null text is empty.  Without any
    labelled text the machine is neutral: every score is 0.5.  The driver gets
    only the features of the sample.
    """
    sample = labelled_sample(docs, labels, most)
    sample = sample.select("doc_id", F.col("label").cast("double").alias("label"), _features_of(F.col("text")).alias("x"))
    table = sample.toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    if not len(table):
        n = features([b""]).shape[1]
        return FactorisationMachine(np.zeros(n), np.ones(n), 0.0, np.zeros(n), np.zeros((n, RANK)))
    x = table.column("x").combine_chunks().values.to_numpy().reshape(len(table), -1).astype(np.float64)
    return train(x, table.column("label").to_numpy())


@F.arrow_udf(T.ArrayType(T.FloatType()))
def _features_of(texts: pa.Array) -> pa.Array:
    found = [features(part) for _, part in chunks(texts)]
    return pa.array([row for part in found for row in part.astype(np.float32)], pa.list_(pa.float32()))


def train(x: np.ndarray, label: np.ndarray, seed: int = 7) -> FactorisationMachine:
    """Fit by Adam on the logistic loss of all rows; each label has the same total weight."""
    rng = np.random.default_rng(seed)
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    z = np.clip((x - center) / scale, -5, 5)
    share = label.mean()
    weight = np.where(label == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9)) / len(label)
    state = [np.zeros(1), np.zeros(x.shape[1]), rng.normal(0, 0.01, (x.shape[1], RANK))]
    first, second = ([np.zeros_like(s) for s in state] for _ in range(2))
    for step in range(1, STEPS + 1):
        rows = rng.integers(0, len(z), 512)
        xs, factors = z[rows], state[2]
        pairs, sums = _pairs(xs, factors)
        error = (_sigmoid(state[0] + xs @ state[1] + pairs) - label[rows]) * weight[rows] * len(label) / len(rows)
        slopes = [
            np.array([error.sum()]),
            xs.T @ error + 1e-4 * state[1],
            xs.T @ (error[:, None] * sums) - ((xs**2).T @ error)[:, None] * factors + 1e-3 * factors,
        ]
        for s, m, v, g in zip(state, first, second, slopes):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            s -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return FactorisationMachine(center, scale, float(state[0][0]), state[1], state[2])


def quality_score(text: Column, machine: FactorisationMachine) -> Column:
    """Probability that a reader would label the whole text 1; a null text is empty."""

    @F.arrow_udf("double")
    def of_texts(texts: pa.Array) -> pa.Array:
        scores = [machine.score(features(part)) for _, part in chunks(texts)]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return of_texts(text)
