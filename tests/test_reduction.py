"""Dependency, subset scores, reduct search and the reduction laws."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from roughspark.operators import classes
from roughspark.operators.bins import fit_bin_model
from roughspark.operators.blocks import (
    assign_blocks,
    block_reducts,
    blocks_from_lists,
    collect_layout,
    intersect_reducts,
    pick_reducts,
    union_reducts,
)
from roughspark.operators.scoring import Block, best_subsets, score_blocks, with_attrs
from roughspark.plans.reduction import candidates_frame, iteration_attrition, reduce_attributes

F1 = [
    (0, 0, 0, 0, 0),
    (0, 0, 0, 0, 1),
    (1, 0, 1, 1, 0),
    (1, 0, 1, 1, 1),
    (1, 1, 0, 0, 0),
    (0, 1, 1, 1, 0),
    (1, 2, 0, 0, 1),
    (1, 2, 1, 1, 1),
    (0, 4, 4, 4, 4),
]

F2 = [(0, 0, 0, 0), (1, 0, 0, 0), (1, 1, 0, 0), (1, 1, 0, 0), (0, 2, 0, 1), (0, 2, 1, 0)]


def decision(spark, rows):
    """Rows of ``label, a0, a1, ...`` as a decision table."""
    return spark.createDataFrame(
        [(i, float(r[0]), [float(x) for x in r[1:]]) for i, r in enumerate(rows)],
        "obs_id long, label double, features array<double>",
    )


def scores(spark, rows, attrs, buckets=4, include_full=True):
    table = decision(spark, rows)
    bins = fit_bin_model(table, buckets, len(rows[0]) - 1)
    blocks = [Block(0, 0, 0, tuple(attrs))]
    scored = with_attrs(score_blocks(table, bins, blocks, include_full=include_full), blocks)
    return {tuple(r["attrs"]): r["dependency"] for r in scored.collect()}


def reducts(spark, rows, attrs, buckets=4, include_full=False):
    table = decision(spark, rows)
    bins = fit_bin_model(table, buckets, len(rows[0]) - 1)
    blocks = [Block(0, 0, 0, tuple(attrs))]
    best = with_attrs(best_subsets(score_blocks(table, bins, blocks, include_full=include_full)), blocks)
    return sorted(tuple(r["attrs"]) for r in best.collect())


def test_f1_subset_scores(spark):
    got = scores(spark, F1, [0, 1, 2, 3])
    want = {}
    for s in [(1,), (2,), (3,), (1, 2)]:
        want[s] = 1
    for s in [(0,), (0, 3), (1, 3), (2, 3), (1, 2, 3)]:
        want[s] = 3
    for s in [(0, 1), (0, 2), (0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 1, 2, 3)]:
        want[s] = 9
    assert got == want


def test_f1_reducts_are_all_ties(spark):
    assert reducts(spark, F1, [0, 1, 2, 3]) == [(0, 1), (0, 2)]


def test_f1_equivalence_classes(spark):
    table = decision(spark, F1)
    bins = fit_bin_model(table, 4, 4)
    got = sorted((tuple(r["key"]), r["n"], r["consistent"]) for r in classes.equivalence_classes(table, bins, [0]).collect())
    assert got == [((0,), 4, False), ((1,), 2, False), ((2,), 2, True), ((4,), 1, True)]


def test_f2_conflicts_and_duplicates(spark):
    got = scores(spark, F2, [0, 1, 2])
    assert got[(1,)] == 1 and got[(2,)] == 1 and got[(1, 2)] == 2
    assert got[(0,)] == 4 and got[(0, 1)] == 4 and got[(0, 2)] == 4 and got[(0, 1, 2)] == 4
    assert reducts(spark, F2, [0, 1, 2], include_full=True) == [(0,)]


@pytest.mark.parametrize(
    "labels, dep, full",
    [((0, 0, 0, 1), {(0,): 2, (1,): 2, (0, 1): 4}, [(0, 1)]), ((0, 1, 1, 0), {(0,): 0, (1,): 0, (0, 1): 4}, [(0, 1)])],
)
def test_f3_whole_block_is_never_a_candidate(spark, labels, dep, full):
    rows = [(lab, a, b) for lab, (a, b) in zip(labels, [(0, 0), (0, 1), (1, 0), (1, 1)])]
    assert scores(spark, rows, [0, 1], buckets=1) == dep
    assert reducts(spark, rows, [0, 1], buckets=1) == [(0,), (1,)]
    assert reducts(spark, rows, [0, 1], buckets=1, include_full=True) == full


def test_dependency_of_empty_region_is_zero(spark):
    rows = [(0, 0, 1), (1, 0, 1)]
    table = decision(spark, rows)
    bins = fit_bin_model(table, 4, 2)
    row = classes.dependency(table, bins, [0, 1]).first()
    assert (row["dependency"], row["rows"]) == (0, 2)


def test_f7_layout_order(spark):
    layout = assign_blocks(candidates_frame(spark, list(range(7))), 3, iterations=1, runs=1, seed=42)
    blocks = collect_layout(layout)
    assert [b.attrs for b in blocks] == [(4, 0, 3), (6, 2, 1), (5,)]
    sizes = {
        s: [b.size for b in collect_layout(assign_blocks(candidates_frame(spark, list(range(7))), s, 1, 1, 42))]
        for s in (1, 7, 9)
    }
    assert sizes == {1: [1] * 7, 7: [7], 9: [7]}


def test_f8_pick_union_intersect(spark):
    table = decision(spark, F1)
    bins = fit_bin_model(table, 4, 4)
    layouts = [[[0, 1, 3], [2]], [[0, 2, 3], [1]], [[0, 1, 2], [3]]]
    blocks = [Block(0, it, b.block, b.attrs) for it, lay in enumerate(layouts) for b in blocks_from_lists(lay)]
    found = block_reducts(table, bins, blocks)
    picks = pick_reducts(found, seed=42)
    got = {(r["iteration"], r["block"]): tuple(r["attrs"]) for r in picks.collect()}
    assert got[(0, 0)] == (0, 1) and got[(1, 0)] == (0, 2) and got[(2, 0)] == (0, 2)
    sets = union_reducts(picks)
    per_it = {}
    for r in sets.collect():
        per_it.setdefault(r["iteration"], set()).add(r["attr"])
    assert per_it == {0: {0, 1, 2}, 1: {0, 1, 2}, 2: {0, 2, 3}}
    assert sorted(r["attr"] for r in intersect_reducts(sets, 3).collect()) == [0, 2]


def test_intersection_may_be_empty(spark):
    sets = spark.createDataFrame(
        [(0, 0, 0, 0), (0, 0, 1, 0), (0, 1, 2, 0), (0, 1, 3, 0)], "run int, iteration int, attr int, block int"
    )
    assert intersect_reducts(sets, 2).count() == 0


def random_table(spark, n_rows, n_attrs, seed, labels=3, dup=False):
    rnd = random.Random(seed)
    rows = [tuple([rnd.randrange(labels)] + [rnd.choice([0, 1, 2, 3, 5.5]) for _ in range(n_attrs)]) for _ in range(n_rows)]
    if dup:
        rows = rows + rows
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_dependency_laws(spark, seed):
    rows = random_table(spark, 60, 5, seed)
    table = decision(spark, rows)
    bins = fit_bin_model(table, 4, 5)
    deps = {}
    for attrs in ([0], [0, 1], [0, 1, 2], [0, 1, 2, 3, 4]):
        r = classes.dependency(table, bins, attrs).first()
        assert 0 <= r["dependency"] <= r["rows"] == 60
        deps[len(attrs)] = r["dependency"]
    assert deps[1] <= deps[2] <= deps[3] <= deps[5]
    doubled = decision(spark, random_table(spark, 60, 5, seed, dup=True))
    assert classes.dependency(doubled, bins, [0, 1]).first()["dependency"] == 2 * deps[2]
    relabelled = decision(spark, [(10 - r[0],) + r[1:] for r in rows])
    assert classes.dependency(relabelled, bins, [0, 1]).first()["dependency"] == deps[2]
    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    assert classes.dependency(decision(spark, shuffled).repartition(5), bins, [0, 1]).first()["dependency"] == deps[2]


def test_reduction_laws(spark):
    rows = random_table(spark, 80, 8, 11)
    table = decision(spark, rows)
    kwargs = dict(candidates=[0, 2, 3, 5, 7], buckets=4, n_attrs=8, seed=42)
    assert sorted(r["attr"] for r in reduce_attributes(table, block_size=1, iterations=3, **kwargs).result.collect()) == [
        0, 2, 3, 5, 7,
    ]
    red = reduce_attributes(table, block_size=3, iterations=4, **kwargs)
    result = {r["attr"] for r in red.result.collect()}
    assert result <= {0, 2, 3, 5, 7}
    layout = red.layout.collect()
    for it in range(4):
        members = sorted(r["attr"] for r in layout if r["iteration"] == it)
        assert members == [0, 2, 3, 5, 7]
    attrition = [set(r["attrs"]) for r in iteration_attrition(red.iteration_sets, 4).orderBy("k").collect()]
    assert all(a >= b for a, b in zip(attrition, attrition[1:]))
    assert attrition[-1] == result
    fewer = reduce_attributes(table, block_size=3, iterations=3, **kwargs)
    assert result <= {r["attr"] for r in fewer.result.collect()}


def test_reduction_of_duplicated_rows_is_unchanged(spark):
    rows = random_table(spark, 50, 6, 5)
    kwargs = dict(block_size=3, iterations=3, buckets=4, n_attrs=6, seed=7)
    once = {r["attr"] for r in reduce_attributes(decision(spark, rows), **kwargs).result.collect()}
    twice = {r["attr"] for r in reduce_attributes(decision(spark, rows + rows), **kwargs).result.collect()}
    assert once == twice


def test_reduction_of_empty_table_keeps_single_attribute_ties(spark):
    table = decision(spark, [(0, 1.0, 2.0, 3.0)]).where(F.lit(False))
    from roughspark.operators.bins import Bins

    bins = Bins.from_ranges(4, [0.0, 0.0, 0.0], [1.0, 1.0, 1.0])
    red = reduce_attributes(table, block_size=3, iterations=1, buckets=4, n_attrs=3, bins=bins)
    picks = red.picks.collect()
    assert len(picks) == 1 and len(picks[0]["attrs"]) == 1


def test_per_group_reduction_runs_each_group(spark):
    rows = []
    for g in range(3):
        for i in range(10 if g else 1):  # group 0 has a single row
            rows.append((g, g * 100 + i, float(i % 2), [float((i * (a + 1)) % 4) for a in range(4)]))
    table = spark.createDataFrame(rows, "source_id int, obs_id long, label double, features array<double>")
    red = reduce_attributes(
        table, block_size=2, iterations=2, buckets=4, n_attrs=4, seed=42, group_cols=["source_id"]
    )
    got = {}
    for r in red.result.collect():
        got.setdefault(r["source_id"], set()).add(r["attr"])
    assert set(got) <= {0, 1, 2}
    picks = red.picks.collect()
    assert {r["source_id"] for r in picks} == {0, 1, 2}
    assert len(picks) == 3 * 2 * 2


def test_driver_layout_equals_spark_layout(spark):
    from roughspark.operators.blocks import layout_blocks

    ids = [0, 3, 5, 8, 13, 21, 34, 55, 60]
    spark_layout = collect_layout(assign_blocks(candidates_frame(spark, ids), 4, iterations=3, runs=2, seed=9))
    assert layout_blocks(ids, 4, iterations=3, run_ids=[0, 1], seed=9) == spark_layout


def test_salted_region_join_equals_broadcast(spark, monkeypatch):
    from roughspark.operators import joins

    rows = random_table(spark, 200, 3, 21, labels=2)
    rows += [(1, 0, 0, 0)] * 150  # one hot class with a third of the rows
    table = decision(spark, rows)
    bins = fit_bin_model(table, 4, 3)
    want_pos = sorted(tuple(r) for r in classes.positive_region(table, bins, [0, 1]).collect())
    want_bad = sorted(tuple(r[:2]) for r in classes.boundary_region(table, bins, [0, 1]).collect())
    monkeypatch.setattr(classes, "MAX_BROADCAST_CLASSES", 0)
    monkeypatch.setattr(joins, "HOT_SHARE", 10)
    weighed = []

    def watched(big, small, *args, **kwargs):
        weighed.append(small.agg(F.sum("n")).first()[0])
        return joins.skew_safe_join(big, small, *args, **kwargs)

    monkeypatch.setattr(classes, "skew_safe_join", watched)
    got_pos = sorted(tuple(r) for r in classes.positive_region(table, bins, [0, 1]).collect())
    got_bad = sorted(tuple(r[:2]) for r in classes.boundary_region(table, bins, [0, 1]).collect())
    assert got_pos == want_pos and got_bad == want_bad
    # Hot classes are looked for among all rows, also those of classes that the region leaves out.
    assert weighed == [len(rows)] * 2


def test_rule_holdout_by_brute_force(spark, monkeypatch):
    train = [*random_table(spark, 60, 3, 5, labels=2), (1, 0, 0, 0)]
    test = [*random_table(spark, 90, 3, 6, labels=2), *[(1, 0, 0, 0)] * 80]
    tables = decision(spark, train), decision(spark, test)
    coding = fit_bin_model(tables[0], 4, 3)
    keys = [[tuple(r["codes"]) for r in classes.code_array(t, coding, [0, 1], keep=[]).collect()] for t in tables]
    labels = {}
    for key, row in zip(keys[0], train):
        labels.setdefault(key, set()).add(row[0])
    rules = {key: found.pop() for key, found in labels.items() if len(found) == 1}
    covered = [rules[key] == row[0] for key, row in zip(keys[1], test) if key in rules]
    for limit in (classes.MAX_BROADCAST_CLASSES, 0):
        monkeypatch.setattr(classes, "MAX_BROADCAST_CLASSES", limit)
        got = classes.rule_holdout(*tables, [0, 1], buckets=4, n_attrs=3).first()
        assert tuple(got)[:3] == (len(test), len(covered), sum(covered))
    assert tuple(classes.rule_holdout(tables[0], tables[1].limit(0), [0, 1], 4, 3).first()) == (0, 0, 0, None)


def test_salted_group_ranges_equal_broadcast(spark, monkeypatch):
    from roughspark.operators import bins as binning

    rows = [(g % 3 if g < 60 else 0, i, 0.0, [float(i % 7), float((i * 3) % 5)]) for i, g in enumerate(range(150))]
    table = spark.createDataFrame(rows, "g int, obs_id long, label double, features array<double>")
    want = sorted((r["obs_id"], tuple(r["_lo"]), tuple(r["_hi"])) for r in binning.attach_group_ranges(table, ["g"], 2).collect())
    monkeypatch.setattr(binning, "MAX_BROADCAST_GROUPS", 0)
    got = sorted((r["obs_id"], tuple(r["_lo"]), tuple(r["_hi"])) for r in binning.attach_group_ranges(table, ["g"], 2).collect())
    assert got == want


def test_core_attributes_by_brute_force(spark):
    rows = random_table(spark, 120, 6, 4, labels=2)
    table = decision(spark, rows)
    bins = fit_bin_model(table, 4, 6)
    cands = [0, 1, 2, 3, 4, 5]
    full = classes.dependency(table, bins, cands).first()["dependency"]
    got = {r["attr"]: (r["dependency_without"], r["loss"], r["core"]) for r in classes.core_attributes(table, bins, cands).collect()}
    for a in cands:
        rest = [c for c in cands if c != a]
        dep = classes.dependency(table, bins, rest).first()["dependency"]
        assert got[a] == (dep, full - dep, full - dep > 0)


def test_block_size_sweep_in_one_plan(spark):
    from roughspark.plans.reduction import block_size_sweep

    rows = random_table(spark, 90, 7, 8)
    table = decision(spark, rows)
    bins = fit_bin_model(table, 4, 7)
    out = {r["block_size"]: r for r in block_size_sweep(table, [1, 3, 7], iterations=3, buckets=4, n_attrs=7, bins=bins).collect()}
    assert list(out[1]["attrs"]) == list(range(7))
    for s in (1, 3, 7):
        attrs = list(out[s]["attrs"])
        assert out[s]["size"] == len(attrs)
        want = classes.dependency(table, bins, attrs).first()["dependency"] if attrs else 0
        assert out[s]["dependency"] == want
