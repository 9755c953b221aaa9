"""Equal-width bin codes: boundary cases, and agreement of all code paths with the rule."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roughspark.functions.kernels import below_numpy, codes_numpy
from roughspark.operators.bins import Bins, code_array, fit_bin_model, with_codes


def rule_code(v: float, lo: float, hi: float, buckets: int) -> int:
    """The rule, written out edge by edge."""
    width = (hi - lo) / buckets
    edges = [lo + width * k for k in range(buckets)]
    below = sum(1 for e in edges if e < v)
    if below == buckets:
        return buckets
    return max(k for k in range(buckets) if edges[k] == edges[below])


def table_of(spark, columns: list[list[float]], labels=None):
    rows = list(zip(*columns))
    labels = labels or [0.0] * len(rows)
    return spark.createDataFrame(
        [(i, float(lab), [float(x) for x in r]) for i, (lab, r) in enumerate(zip(labels, rows))],
        "obs_id long, label double, features array<double>",
    )


def codes_of(df, bins, attrs, narrow=True):
    if narrow:
        out = with_codes(df, bins, attrs).orderBy("obs_id").collect()
        return [[r[f"_c{a}"] for a in attrs] for r in out]
    out = code_array(df, bins, attrs, keep=["obs_id"]).orderBy("obs_id").collect()
    return [list(r["codes"]) for r in out]


def test_boundaries_closed_on_the_right(spark):
    # Range 0..10 with 4 buckets: edges 0, 2.5, 5, 7.5.
    values = [0, 1, 2.5, 2.6, 5, 7.5, 7.6, 10]
    df = table_of(spark, [values])
    bins = fit_bin_model(df, 4, 1)
    assert bins.edges(0) == [0.0, 2.5, 5.0, 7.5]
    expected = [0, 1, 1, 2, 2, 3, 4, 4]
    assert [c[0] for c in codes_of(df, bins, [0])] == expected


def test_constant_attribute_codes_to_b_minus_one(spark):
    df = table_of(spark, [[7, 7, 7]])
    bins = fit_bin_model(df, 4, 1)
    assert [c[0] for c in codes_of(df, bins, [0])] == [3, 3, 3]


def test_computed_edges_not_the_ceil_shortcut(spark):
    df = table_of(spark, [[1, 1.1, 1.3, 1.6, 2]])
    bins = fit_bin_model(df, 10, 1)
    assert [c[0] for c in codes_of(df, bins, [0])] == [0, 1, 3, 6, 10]


def test_wide_and_narrow_paths_agree(spark):
    rng = np.random.default_rng(7)
    cols = [list(rng.normal(size=40) * (k + 1)) for k in range(12)]
    cols[3] = [5.0] * 40  # a constant column
    cols[5] = [round(x, 1) for x in cols[5]]  # many values on edges
    df = table_of(spark, cols)
    bins = fit_bin_model(df, 10, 12)
    attrs = list(range(12))
    narrow = codes_of(df, bins, attrs, narrow=True)
    wide = codes_of(df, bins, attrs, narrow=False)
    assert narrow == wide
    brute = [[rule_code(cols[a][i], min(cols[a]), max(cols[a]), 10) for a in attrs] for i in range(40)]
    assert wide == brute


finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)


@settings(max_examples=200, deadline=None)
@given(st.lists(finite, min_size=1, max_size=30), st.integers(min_value=1, max_value=40))
def test_kernel_matches_rule(values, buckets):
    lo, hi = min(values), max(values)
    width = (hi - lo) / buckets
    x = np.asarray(values).reshape(-1, 1)
    got = codes_numpy(x, np.array([lo]), np.array([width]), buckets)[:, 0].tolist()
    assert got == [rule_code(v, lo, hi, buckets) for v in values]
    below = below_numpy(x, np.array([lo]), np.array([width]), buckets)[:, 0].tolist()
    edges = [lo + width * k for k in range(buckets)]
    assert below == [sum(1 for e in edges if e < v) for v in values]


def test_tiny_width_falls_back_to_edge_counting():
    # Edges of a range this narrow against its magnitude coincide in doubles.
    lo = 1e16
    hi = lo + 4.0
    values = [lo, lo + 2.0, hi]
    x = np.asarray(values).reshape(-1, 1)
    got = codes_numpy(x, np.array([lo]), np.array([(hi - lo) / 10]), 10)[:, 0].tolist()
    assert got == [rule_code(v, lo, hi, 10) for v in values]


def test_codes_in_range_and_model_shape(spark):
    df = table_of(spark, [[0.0, 1.0, 2.0], [3.0, 3.0, 9.0]])
    bins = fit_bin_model(df, 5, 2)
    assert isinstance(bins, Bins) and bins.n_attrs == 2
    for row in codes_of(df, bins, [0, 1], narrow=False):
        assert all(0 <= c <= 5 for c in row)
    assert math.isclose(bins.width[1], 1.2)


def test_per_group_bins_match_group_fits(spark):
    from roughspark.operators.bins import GroupBins, attach_group_ranges

    width = 10
    rows = [
        (g, g * 100 + i, 0.0, [float((i * (a + 1) + g) % 7) * (g + 1) for a in range(width)])
        for g in range(3)
        for i in range(8)
    ]
    df = spark.createDataFrame(rows, "g int, obs_id long, label double, features array<double>")
    for attrs in ([0, 1], list(range(width))):  # narrow expressions, then the Arrow path
        joined = attach_group_ranges(df, ["g"], width, attrs)
        coded = code_array(joined, GroupBins(10, attrs, width), attrs, keep=["obs_id"])
        got = {r["obs_id"]: list(r["codes"]) for r in coded.collect()}
        for g in range(3):
            part = df.where(F.col("g") == g)
            bins = fit_bin_model(part, 10, width)
            for r in code_array(part, bins, attrs, keep=["obs_id"]).collect():
                assert got[r["obs_id"]] == list(r["codes"])
