"""Greedy growth, drift by month, stability by seed and accuracy of reducts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from roughspark import queries
from roughspark.operators.bins import fit_bin_model
from roughspark.operators.classes import dependency
from roughspark.operators.drift import bin_drift
from roughspark.operators.growth import dependency_growth
from roughspark.plans import jobs, studies
from roughspark.sources.observations import decision_table, read_observations


@pytest.fixture(scope="module")
def observations(spark, data_root):
    return read_observations(spark, f"{data_root}/sf0.001/observations.parquet")


def test_growth_adds_the_best_attribute_each_time(spark):
    rng = random.Random(5)
    rows = [(float(rng.randrange(2)), [float(rng.randrange(3)) for _ in range(5)]) for _ in range(60)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "obs_id long, label double, features array<double>")
    # Codes of 2**13 buckets take 14 bits, so five of them need two longs.
    for buckets in (4, 2**13):
        bins = fit_bin_model(table, buckets, 5)

        def decided(attrs):
            return dependency(table, bins, attrs).first()["dependency"] if attrs else 0

        have, want = [], []
        while decided(have) < decided(range(5)):
            best = max((a for a in range(5) if a not in have), key=lambda a: (decided(have + [a]), -a))
            have.append(best)
            want.append((len(have), best, decided(have), decided(have) / 60))
        assert want and [tuple(r) for r in dependency_growth(table, bins, range(5)).collect()] == want
    assert dependency_growth(table.where("false"), bins, [0, 1]).count() == 0


def test_drift_counts_codes_and_values_outside(spark):
    def day(month):
        return dt.datetime(2026, month, 3, tzinfo=dt.timezone.utc)

    rows = [(day(1), [0.0]), (day(1), [10.0]), (day(2), [0.0]), (day(2), [10.0]), (day(4), [11.0]), (day(4), [0.0])]
    table = spark.createDataFrame(rows + [(day(4), [-1.0])], "observed_at timestamp, features array<double>")
    got = [tuple(r) for r in bin_drift(table, 2, 1).orderBy("month").collect()]
    # Codes of the first month: 0 and 2, half each; of the last one: 2, 0 and 0.
    assert got[0] == (dt.date(2026, 2, 1), 0, 2, 0, 0.0)
    assert got[1][:4] == (dt.date(2026, 4, 1), 0, 3, 2) and abs(got[1][4] - 1 / 6) < 1e-12
    assert bin_drift(table.where("false"), 2, 1).count() == 0


def test_each_seed_gives_the_result_of_its_own_job(spark, observations, scratch_dir):
    params = dict(candidates=list(range(12)), block_size=4, iterations=2, buckets=10)
    table = decision_table(observations)
    found = studies.seed_stability_job(spark, table, f"{scratch_dir}/all", seeds=(7, 3, 3), **params).collect()
    results = {}
    for seed in (3, 7):
        own = jobs.reduce_attributes_job(spark, observations, f"{scratch_dir}/{seed}", seed=seed, **params)
        results[seed] = {r["attr"] for r in own.collect()}
        assert {r["attr"] for r in jobs.read_ids(spark, f"{scratch_dir}/all/seed={seed}").collect()} == results[seed]
    want = {a: sum(a in kept for kept in results.values()) for a in range(12)}
    assert {r["attr"]: r["selected"] for r in found} == want
    assert all(r["disagreement"] == (r["selected"] == 1) and r["seeds"] == 2 for r in found)


def test_forest_on_all_candidates_beats_the_baseline(spark, data_root):
    rows = {r["attribute_set"]: r for r in queries.reduct_accuracy_job_report(spark, f"{data_root}/sf0.01").collect()}
    assert rows["candidates"]["accuracy"] >= rows["candidates"]["baseline"] + 0.2
    assert set(rows["reduct"]["attrs"]) <= set(rows["candidates"]["attrs"])


def test_no_attributes_score_the_baseline(spark, observations, scratch_dir):
    table = decision_table(observations)
    rows = studies.reduct_accuracy_job(spark, table, table, f"{scratch_dir}/none", candidates=[], block_size=2).collect()
    assert [r["accuracy"] for r in rows] == [r["baseline"] for r in rows] and not os.path.exists(f"{scratch_dir}/none/reduct")
