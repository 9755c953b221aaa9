"""Column cosine, greedy star groups and candidate selection."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from roughspark.operators.cosine import approx_column_cosine, column_cosine, similar_pairs
from roughspark.operators import groups as grouping
from roughspark.operators.groups import (
    cross_group_edges,
    group_candidates,
    group_summary,
    space_attributes,
    star_groups,
    threshold_edges,
)
from roughspark.sources.similarity import similarity_edges

F5 = [[1, 1, 0, -1, 0, 2], [0, 1, 1, 0, 0, 0], [0, 0, 0, 0, 0, 0]]


def table(spark, rows):
    return spark.createDataFrame([([float(x) for x in r],) for r in rows], "features array<double>")


def sweep(n, edges):
    """The sequential sweep in id order, as the definition states it."""
    adj = {v: set() for v in range(n)}
    for i, j in edges:
        adj[i].add(j)
        adj[j].add(i)
    claimed, groups = set(), {}
    for v in range(n):
        if v in claimed:
            continue
        taken = sorted(u for u in adj[v] if u not in claimed and u != v)
        if taken:
            claimed.add(v)
            claimed.update(taken)
            groups[v] = [v] + taken
    return {a: lead for lead, members in groups.items() for a in members}


def groups_of(spark, n, pairs, threshold=0.5):
    edges = spark.createDataFrame(
        [(0, i, j, 1.0) for i, j in pairs] or [(0, 0, 1, 0.0)], "space_id long, i int, j int, cosine double"
    )
    got = star_groups(threshold_edges(edges, threshold)).collect()
    return {r["attr"]: r["leader"] for r in got}


def test_f5_cosines_and_groups(spark):
    cos = {(r["i"], r["j"]): r["cosine"] for r in column_cosine(table(spark, F5), 6).collect()}
    assert all(4 not in k for k in cos)
    assert math.isclose(cos[(0, 5)], 1.0) and math.isclose(cos[(0, 3)], -1.0)
    assert math.isclose(cos[(1, 3)], -math.sqrt(0.5)) and math.isclose(cos[(1, 2)], math.sqrt(0.5))
    edges = column_cosine(table(spark, F5), 6).withColumn("space_id", F.lit(0).cast("long"))
    got = {r["attr"]: r["leader"] for r in star_groups(threshold_edges(edges, 0.7)).collect()}
    assert got == {0: 0, 1: 0, 5: 0}
    exact = {r["attr"]: r["leader"] for r in star_groups(threshold_edges(edges, 1.0)).collect()}
    assert exact == {0: 0, 5: 0}
    pairs = {(r["i"], r["j"]) for r in similar_pairs(column_cosine(table(spark, F5), 6), 0.7).collect()}
    assert pairs == {(0, 1), (0, 5), (1, 2), (1, 5)}


def test_f6_leader_decided_late(spark):
    assert groups_of(spark, 5, [(0, 1), (1, 2), (2, 4), (3, 4)]) == {0: 0, 1: 0, 2: 2, 4: 2}


@pytest.mark.parametrize("swept", [0, 12, grouping.SWEPT])
@pytest.mark.parametrize("seed", range(3))
def test_parallel_rounds_match_the_sweep(spark, monkeypatch, seed, swept):
    monkeypatch.setattr(grouping, "SWEPT", swept)
    rnd = random.Random(seed)
    n = 30
    pairs = sorted({tuple(sorted(rnd.sample(range(n), 2))) for _ in range(rnd.randrange(10, 60))})
    assert groups_of(spark, n, pairs) == sweep(n, pairs)


def test_long_chain_needs_no_more_joins_than_a_short_one(spark):
    pairs = [(i, i + 1) for i in range(500)]
    assert groups_of(spark, 501, pairs) == sweep(501, pairs)
    edges = spark.createDataFrame([(0, *p) for p in pairs], "space_id long, i int, j int")
    plans = [star_groups(e)._jdf.queryExecution().optimizedPlan().toString() for e in (edges.where("i < 3"), edges)]
    assert plans[0].count("Join ") == plans[1].count("Join ")


def test_candidates_take_one_member_per_group(spark):
    edges = column_cosine(table(spark, F5), 6).withColumn("space_id", F.lit(0).cast("long"))
    groups = star_groups(threshold_edges(edges, 0.7))
    universe = spark.range(6).select(F.lit(0).cast("long").alias("space_id"), F.col("id").cast("int").alias("attr"))
    cands = sorted(r["attr"] for r in group_candidates(groups, universe, 42).collect())
    assert [c for c in cands if c in (2, 3, 4)] == [2, 3, 4]
    assert len([c for c in cands if c in (0, 1, 5)]) == 1


def test_edges_from_dirty_lists(spark):
    # Made-up neighbour lists with self pairs, NaN, out-of-range ids and repeats.
    lists = spark.createDataFrame(
        [
            (1, 0, [(0, 1.0), (1, 0.9), (1, 0.9), (7, 0.99), (2, float("nan"))]),
            (1, 1, [(0, 0.95)]),
            (1, 1, [(0, 0.95)]),
            (1, 2, None),
            (2, 0, [(1, -0.5)]),
        ],
        "space_id long, i int, neighbours array<struct<j:int,cosine:double>>",
    )
    spaces = spark.createDataFrame([(1, 3), (2, 2), (3, 4)], "space_id long, n_attrs int")
    got = sorted(tuple(r) for r in similarity_edges(lists, spaces).collect())
    assert got == [(1, 0, 1, 0.95), (2, 0, 1, -0.5)]
    groups = star_groups(threshold_edges(similarity_edges(lists, spaces), 0.9))
    summary = {r["space_id"]: tuple(r)[1:] for r in group_summary(groups, spaces).collect()}
    assert summary == {1: (3, 1, 2, 2, 2), 2: (2, 0, 0, 0, 2), 3: (4, 0, 0, 0, 4)}
    cands = group_candidates(groups, space_attributes(spaces), 42)
    assert cands.where("space_id = 3").count() == 4
    assert cross_group_edges(similarity_edges(lists, spaces), groups, 0.9).count() == 0


def test_approximate_cosine_within_tolerance(spark):
    rng = __import__("numpy").random.default_rng(3)
    base = rng.normal(size=(40_000, 3))
    cols = [base[:, 0], base[:, 0] * 0.8 + base[:, 1] * 0.6, base[:, 1], base[:, 2] + 0.3, base[:, 2] * -1.0]
    rows = list(zip(*[c.tolist() for c in cols]))
    df = spark.createDataFrame([([float(x) for x in r],) for r in rows], "features array<double>")
    exact = {(r["i"], r["j"]): r["cosine"] for r in column_cosine(df, 5).collect()}
    approx = {(r["i"], r["j"]): r["cosine"] for r in approx_column_cosine(df, 0.5, 5).collect()}
    for k, v in approx.items():
        assert abs(v - exact[k]) <= 0.05
    assert {k for k, v in exact.items() if v >= 0.55} <= set(approx)
    assert not {k for k, v in exact.items() if v < 0.45} & set(approx)


def test_column_cosine_matches_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(12)
    x = rng.normal(size=(500, 7))
    x[:, 4] = 0.0  # a zero-norm column has no pairs
    df = spark.createDataFrame([([float(v) for v in r],) for r in x], "features array<double>").repartition(3)
    got = {(r["i"], r["j"]): r["cosine"] for r in column_cosine(df, 7).collect()}
    norms = np.sqrt((x * x).sum(axis=0))
    want = {
        (i, j): float(x[:, i] @ x[:, j] / (norms[i] * norms[j]))
        for i in range(7)
        for j in range(i + 1, 7)
        if norms[i] > 0 and norms[j] > 0
    }
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
