"""Large blocks and keys, extreme and narrow value ranges, and estimates."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from roughspark import queries
from roughspark.functions.codes import bin_code
from roughspark.functions.kernels import codes_numpy
from roughspark.operators.bins import fit_bin_model
from roughspark.operators.classes import dependency
from roughspark.operators.cosine import approx_column_cosine, column_cosine
from roughspark.operators.scoring import Block, score_blocks
from roughspark.plans.reduction import reduce_attributes


def _rows(spark, n, width, values, seed=1):
    rng = random.Random(seed)
    rows = [(i, float(rng.randrange(2)), [float(rng.randrange(values)) for _ in range(width)]) for i in range(n)]
    return spark.createDataFrame(rows, "obs_id long, label double, features array<double>")


def test_block_keys_of_more_than_64_bits(spark):
    table = _rows(spark, 60, 16, 3)
    bins = fit_bin_model(table, 20, 16)
    scored = score_blocks(table, bins, [Block(0, 0, 0, tuple(range(16)))], include_full=True)
    found = {r["mask"]: r["dependency"] for r in scored.where("mask in (65535, 32769, 8195)").collect()}
    assert scored.count() == 2**16 - 1
    for mask, got in found.items():
        attrs = [p for p in range(16) if mask >> p & 1]
        assert got == dependency(table, bins, attrs).first()["dependency"]


def test_blocks_of_more_than_16_attributes(spark):
    table = _rows(spark, 12, 18, 3)
    bins = fit_bin_model(table, 4, 18)
    scored = score_blocks(table, bins, [Block(0, 0, 0, tuple(range(18)))])
    total = scored.agg(F.count("*"), F.countDistinct("mask"), F.max("mask")).first()
    assert tuple(total) == (2**18 - 2, 2**18 - 2, 2**18 - 2)
    mask = 1 << 17 | 1 << 3
    assert scored.where(f"mask = {mask}").first()["dependency"] == dependency(table, bins, [3, 17]).first()["dependency"]


def test_narrow_and_overflowing_ranges_code_alike_everywhere(spark):
    ranges = [(1e9, 1e9 + 4e-7), (1.0, 1.0 + 4e-16), (-1.7e308, 1.7e308), (5.0, 5.0), (0.0, 1.0)]
    for lo, hi in ranges:
        values = [lo, hi, lo / 2 + hi / 2, float(np.nextafter(lo, hi))]
        width = (hi - lo) / 10
        wanted = codes_numpy(np.array(values)[:, None], np.array([lo]), np.array([width]), 10)[:, 0].tolist()
        df = spark.createDataFrame([(i, v, lo, hi) for i, v in enumerate(values)], "i int, v double, lo double, hi double")
        fixed, joined = bin_code(F.col("v"), lo, hi, 10), bin_code(F.col("v"), F.col("lo"), F.col("hi"), 10)
        rows = df.select("i", fixed.alias("a"), joined.alias("b")).orderBy("i").collect()
        assert [r["a"] for r in rows] == wanted == [r["b"] for r in rows]


def test_single_precision_cosines_stay_close(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_t(2, size=(3000, 5)) * [1e-200, 1, 1e100, 5, 0] + [0, 2, 1e100, 9, 0]
    table = spark.createDataFrame([(row.tolist(),) for row in x], "features array<double>")
    exact = {(r["i"], r["j"]): r["cosine"] for r in column_cosine(table, 5).collect()}
    close = {(r["i"], r["j"]): r["cosine"] for r in approx_column_cosine(table, -1.0, 5).collect()}
    assert exact.keys() == close.keys() and all(abs(exact[k] - close[k]) < 0.001 for k in exact)


def test_sampled_dependency_is_near_the_whole(spark, data_root):
    found = queries.dependency_on_sample_report(spark, f"{data_root}/sf0.01").first()
    whole = queries.dependency_report(spark, f"{data_root}/sf0.01").first()
    assert abs(found["share"] - whole["dependency"] / whole["rows"]) < 0.02


def test_tasks_count_alike_however_rows_are_split(spark, monkeypatch):
    """Groups that are split, groups that fit one task, copies of a small table: the same scores."""
    from roughspark.operators import scoring

    rows = [(None if i % 7 == 0 else i % 3, "ab"[i % 5 // 3], [float((i * a) % 11) for a in range(1, 7)]) for i in range(400)]
    table = spark.createDataFrame(rows, "g int, label string, features array<double>").withColumn("_rows", F.lit(150).cast("long"))
    bins = fit_bin_model(table, 3, 6)
    blocks = [Block(0, i, b, (b, (b + 1 + i) % 6, (b + 3) % 6)) for i in range(6) for b in range(6) if (b + 1 + i) % 6 not in (b, (b + 3) % 6)]

    def scores(group_cols):
        found = scoring.score_blocks(table, bins, blocks, group_cols=group_cols)
        return sorted(map(str, found.select(*group_cols, "iteration", "block", "mask", "dependency").collect()))

    whole, plain = scores(["g"]), scores([])
    assert len(plain) == 6 * len(blocks) and len(whole) == 4 * len(plain)
    monkeypatch.setattr(scoring, "HELD_ROWS", 40)
    monkeypatch.setattr(scoring, "OUT_ROWS", 100)
    assert scores(["g"]) == whole and scores([]) == plain
    monkeypatch.setattr(scoring, "NARROW", 2)
    assert scores(["g"]) == whole and scores([]) == plain


def test_layout_of_over_a_million_entries(spark):
    table = spark.createDataFrame([(0.0, [1.0, 2.0])], "label double, features array<double>")
    red = reduce_attributes(table, block_size=1, iterations=1000, runs=510, n_attrs=2)
    assert red.picks.count() == 1_020_000 and red.result.count() == 2 * 510
