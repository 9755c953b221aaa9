"""Physical plans: pruned scans, bounded broadcasts, no cartesian products."""

from __future__ import annotations

from roughspark import queries


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_is_three_aggregations_without_joins_of_rows(spark, data_root):
    df = queries.score_subsets_report(spark, f"{data_root}/sf0.01")
    plan = plan_of(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("Exchange hashpartitioning") <= 4
    assert "BatchEvalPython" not in plan


def test_reduction_plan_has_no_row_join_and_codes_in_arrow_batches(spark, data_root):
    df = queries.embedding_flagship_report(spark, f"{data_root}/sf0.001")
    plan = plan_of(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = queries.dependency_report(spark, f"{data_root}/sf0.01")
    plan = plan_of(df)
    assert "ReadSchema: struct<label:double,features:array<double>>" in plan


def test_region_join_broadcasts_bounded_class_table(spark, data_root):
    df = queries.positive_region_report(spark, f"{data_root}/sf0.01")
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
