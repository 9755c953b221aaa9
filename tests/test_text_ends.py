"""Line ends, run numbers of large requests, and tables stored as folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from roughspark import queries
from roughspark.functions.text import INT_TOKEN, drop_trailing_cr
from roughspark.sources.launch import pending_runs


def test_only_one_trailing_carriage_return_is_dropped(spark):
    rows = spark.createDataFrame([("1,2\r",), ("1,2\r\r",), ("1,2",)], "line string")
    assert [r[0] for r in rows.select(drop_trailing_cr(F.col("line"))).collect()] == ["1,2", "1,2\r", "1,2"]


def test_number_with_a_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("5",), ("5\n",)], "t string")
    assert [r[0] for r in rows.select(F.col("t").rlike(INT_TOKEN)).collect()] == [True, False]


def test_runs_of_a_large_request(spark):
    args = ["in", "candidates", "out", "1", "1", "10", "200000"]
    requests = spark.createDataFrame([(1, args)], "request_id int, args array<string>")
    log = spark.createDataFrame([(1, 70000, "finished")], "request_id int, run int, status string")
    found = pending_runs(requests, log).agg(F.count("*"), F.sum("run"), F.max("run")).first()
    assert tuple(found) == (199_999, sum(range(200_000)) - 70_000, 199_999)


def test_streams_read_a_table_of_part_files(spark, data_root, scratch_dir):
    one = f"{data_root}/sf0.001"
    spark.read.parquet(f"{one}/observations.parquet").repartition(3).write.parquet(f"{scratch_dir}/observations.parquet")
    for report in (queries.stream_validation_counts_report, queries.stream_attribute_ranges_report):
        want = sorted(map(tuple, report(spark, one).collect()))
        assert want and sorted(map(tuple, report(spark, scratch_dir).collect())) == want
