"""Every report with a reference SQL statement returns exactly what DuckDB returns."""

from __future__ import annotations

import pytest

from roughspark import queries
from roughspark.oracles import oracle_queries

from .compare import diff, duck, rows_of_duck, rows_of_spark

NAMES = sorted(oracle_queries())


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, sf_dir, con, name):
    report = getattr(queries, f"{name}_report")
    got = rows_of_spark(report(spark, sf_dir))
    want = rows_of_duck(con, oracle_queries()[name])
    assert got == want, diff(got, want)
