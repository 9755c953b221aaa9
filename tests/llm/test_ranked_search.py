"""Ranked search against a plain scan of all documents. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from roughspark.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(docs: list[tuple], queries: list[tuple], best: int) -> list[tuple]:
    counted = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n_docs, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    holders = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in queries:
        scores = []
        for (doc_id, counts), size in zip(counted, sizes):
            m = 75 + 25 * size * n_docs // max(n_terms, 1)
            score = 0
            for t in terms(text):
                if counts[t]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                    score += w * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        ranked = sorted(scores)[:best]
        rows += [(item, rank + 1, doc_id, -less) for rank, (less, _, doc_id) in enumerate(ranked)]
    return rows


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(9)
    words = [f"{rng.choice('abñé漢')}{i}" for i in range(300)]

    def pick(n: int) -> str:
        return " ".join(words[int(300 * rng.random() ** 3)] for _ in range(n))

    docs = [(i, pick(rng.randrange(1, 90))) for i in range(700)]
    same = docs[5][1]
    docs += [(700 + i, same) for i in range(40)] + [(None, same), (3, docs[3][1]), (800, None), (801, ""), (802, "- . _")]
    docs += [(803, pick(50_000))]
    queries = [(i, pick(rng.randrange(1, 40))) for i in range(25)]
    return docs, [*queries, (25, same), (25, same), (26, None), (27, "unheard"), (None, "A1 a1, É2")]


@pytest.mark.parametrize(("block", "leaf", "tree"), [(20_000, 64, 4_096), (40, 5, 100)])
def test_equals_a_scan_of_all_documents(spark, tables, monkeypatch, block, leaf, tree):
    monkeypatch.setattr(ranked_search, "TERMS", block)
    monkeypatch.setattr(ranked_search, "LEAF", leaf)
    monkeypatch.setattr(ranked_search, "TREE_DOCS", tree)
    docs, queries = tables
    found = ranked_search.search(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(3),
        spark.createDataFrame(queries, "item_id int, text string"),
    )
    assert Counter(map(tuple, found.collect())) == Counter(scan(docs, queries, 20))


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert ranked_search.search(docs.limit(0), queries).collect() == []
    assert ranked_search.search(docs, queries.limit(0)).collect() == []


def test_bounds_hold_every_score():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 12, 500)
    places = np.concatenate([rng.choice(50, s, replace=False) for s in sizes])
    vectors = ranked_search.Vectors(sizes, places, rng.integers(1, 10**9, sizes.sum()), 50)
    query = rng.integers(0, 4, 50)
    for ball in ranked_search.Ball(vectors, np.arange(500)).nodes():
        bound = ball.centre @ query + ball.radius * math.sqrt(query @ query)
        assert vectors.take(ball.rows).dot(query).max() <= bound * (1 + 1e-6) + 1
