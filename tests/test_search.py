"""Reducts of large blocks by subset size, against the search of all subsets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from roughspark.operators.bins import fit_bin_model
from roughspark.operators.blocks import block_reducts
from roughspark.operators.scoring import Block, best_subsets, score_blocks
from roughspark.operators.search import best_subsets_by_size


def made_up_table(spark, n: int, width: int, seed: int):
    rng = random.Random(seed)
    rows = [(i % 2, [float(rng.randrange(3)) for _ in range(width)]) for i in range(n)]
    rows = [(g, float((x[0] + x[width // 2]) % 3 if rng.random() < 0.97 else 5), x) for g, x in rows]
    return spark.createDataFrame(rows, "g int, label double, features array<double>")


@pytest.mark.parametrize("include_full", [False, True])
@pytest.mark.parametrize("group_cols", [[], ["g"]])
def test_equals_the_full_search(spark, include_full, group_cols):
    table = made_up_table(spark, 120, 9, 4)
    bins = fit_bin_model(table, 4, 9)
    blocks = [Block(0, 0, 0, (0, 1, 2, 3, 4)), Block(0, 0, 1, (8, 7, 6)), Block(0, 1, 0, (5, 4, 3, 2, 1, 0, 8))]
    full = best_subsets(score_blocks(table, bins, blocks, include_full=include_full, group_cols=group_cols), group_cols)
    found = best_subsets_by_size(table, bins, blocks, include_full=include_full, group_cols=group_cols)
    assert found.columns == full.columns
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, full.collect())) != []


def test_block_of_twenty_attributes(spark):
    """The label is the sum of two of the attributes, so the search ends with pairs."""
    rng = random.Random(7)
    values = [[float(rng.randrange(4)) for _ in range(20)] for _ in range(600)]
    table = spark.createDataFrame([(x[3] + x[11], x) for x in values], "label double, features array<double>")
    found = block_reducts(table, fit_bin_model(table, 4, 20), [Block(0, 0, 0, tuple(range(20)))])
    assert [(r.attrs, r.dependency) for r in found.collect()] == [([3, 11], 600)]


def test_no_rows(spark):
    table = made_up_table(spark, 30, 12, 1)
    bins = fit_bin_model(table, 4, 12)
    found = block_reducts(table.where(F.lit(False)), bins, [Block(0, 0, 0, tuple(range(12)))])
    assert sorted((r.attrs, r.dependency) for r in found.collect()) == [([a], 0) for a in range(12)]
