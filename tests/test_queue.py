"""The queue of job requests. Requests, logs and lines are made up for the tests."""

from __future__ import annotations

import os

import pytest

from roughspark.plans import jobs, queue

REQUESTS = "request_id int, args array<string>"
LOG = "event_id long, request_id int, run int, status string"


@pytest.fixture(scope="module")
def tables(spark):
    requests = [
        (1, ["x://h/in/a/", "c/file-01.txt", "o", "2", "2", "4", "2"]),
        (2, ["x://h/in/a/", "c/file-01.txt", "o", "1", "1", "4", "2"]),
        (3, ["x://h/in/none/", "c/file-01.txt", "o", "2", "1", "4", "1"]),
        (4, ["x://h/in/b/", "c/file-9.txt", "o", "2", "1", "4", "1"]),
        (5, ["x://h/in/b/", "c/file-2.txt", "o", "0"]),
        (6, ["x://h/in/b/", "c/file-2.txt", "o", "2", "1", "4", "1"]),
    ]
    log = [(1, 2, 0, " FINISHED"), (2, 2, 1, "started"), (3, 1, 0, "failed")]
    files = [(1, 1, "0, 1,99"), (1, 2, "2"), (2, 1, "2,1")]
    lines = [("in/a/x.csv", i, f"{i % 2},{i % 2},{i % 3},0") for i in range(12)]
    lines += [("in/a/x.csv", 12, "1,2"), ("top.csv", 1, "1,1,1,1"), ("in/b/y.csv", 1, "1,5,5,5"), ("in/b/y.csv", 2, "0,5,6,5")]
    return (
        spark.createDataFrame(requests, REQUESTS),
        spark.createDataFrame(log, LOG),
        spark.createDataFrame(files, "file_id int, line_no int, text string"),
        spark.createDataFrame([(i, *line) for i, line in enumerate(lines)], "line_id long, file_name string, line_no int, line string"),
    )


EXPECTED = {
    (1, 0): ("finished", 12, [0, 1], [0]),
    (1, 1): ("finished", 12, [0, 1], [0]),
    (2, 1): ("finished", 12, [0, 1], [0, 1]),
    (3, 0): ("failed", 0, [0, 1], []),
    (4, 0): ("failed", 2, [], []),
    (6, 0): ("finished", 2, [1, 2], [1]),
}


def outcome(found) -> dict:
    return {(r.request_id, r.run): (r.status, r.rows, r.candidates, r.attrs) for r in found.collect()}


def test_each_pending_run_ends_and_only_unfinished_ones_are_redone(spark, tables, scratch_dir, monkeypatch):
    real = queue.reduce_attributes

    def broken(rows, **parameters):
        if parameters["block_size"] == 1:
            raise RuntimeError("made to fail")
        return real(rows, **parameters)

    monkeypatch.setattr(queue, "reduce_attributes", broken)
    first = outcome(queue.run_pending_requests(spark, *tables, scratch_dir, n_attrs=3))
    assert first == EXPECTED | {(2, 1): ("failed", 12, [0, 1], [])}
    assert not os.path.exists(f"{scratch_dir}/request=2")
    monkeypatch.setattr(queue, "reduce_attributes", real)
    assert outcome(queue.run_pending_requests(spark, *tables, scratch_dir, n_attrs=3)) == EXPECTED
    events = queue.read_events(spark, scratch_dir).groupBy("request_id", "run").count().collect()
    assert {(r.request_id, r.run): r["count"] // 2 for r in events} == {k: 1 + (k[0] in (2, 3, 4)) for k in EXPECTED}
    assert [r.attr for r in jobs.read_ids(spark, f"{scratch_dir}/request=2/run=1").collect()] == [0, 1]
    bad = spark.read.parquet(f"{scratch_dir}/quarantine/*").select("file_name", "line_no", "reason").distinct().collect()
    assert [tuple(r) for r in bad] == [("in/a/x.csv", 12, "field_count")]


def test_nothing_to_do(spark, tables, scratch_dir):
    assert queue.run_pending_requests(spark, tables[0].limit(0), *tables[1:], scratch_dir).collect() == []
