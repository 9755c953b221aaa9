"""Jobs that write results: round trips, refusal to overwrite, resuming after a stop."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from roughspark.plans import jobs
from roughspark.sources.observations import read_observations


def test_ids_round_trip_and_empty_folder(spark, scratch_dir):
    ids = spark.createDataFrame([(5,), (1,), (30,)], "attr int")
    jobs.write_ids(ids, f"{scratch_dir}/a")
    got = [(r["attr"], r["line_no"]) for r in jobs.read_ids(spark, f"{scratch_dir}/a").orderBy("line_no").collect()]
    assert got == [(1, 1), (5, 2), (30, 3)]
    files = [f for f in os.listdir(f"{scratch_dir}/a") if f.startswith("part-")]
    assert len(files) == 1
    jobs.write_ids(ids.where("attr < 0"), f"{scratch_dir}/empty")
    assert os.path.isdir(f"{scratch_dir}/empty")
    assert jobs.read_ids(spark, f"{scratch_dir}/empty").count() == 0


def test_existing_output_is_never_overwritten(spark, scratch_dir):
    ids = spark.createDataFrame([(1,)], "attr int")
    jobs.write_ids(ids, f"{scratch_dir}/once")
    with pytest.raises(AnalysisException):
        jobs.write_ids(ids, f"{scratch_dir}/once")


def test_repeat_runs_resume_and_keep_completed_runs(spark, data_root, scratch_dir):
    obs = read_observations(spark, f"{data_root}/sf0.001/observations.parquet")
    params = dict(block_size=4, iterations=2, buckets=10, seed=42, candidates=list(range(12)))
    out = f"{scratch_dir}/runs"
    first = sorted(tuple(r) for r in jobs.repeat_reduction_job(spark, obs, out, runs=2, **params).collect())
    before = {r: sorted(os.listdir(f"{out}/run={r}")) for r in range(2)}
    mtimes = {r: os.path.getmtime(f"{out}/run={r}/_SUCCESS") for r in range(2)}
    # A stop while run 2 was being written leaves its folder without a commit marker.
    os.makedirs(f"{out}/run=2")
    again = sorted(tuple(r) for r in jobs.repeat_reduction_job(spark, obs, out, runs=3, **params).collect())
    assert [r for r in again if r[0] < 2] == first
    for r in (0, 1):
        assert sorted(os.listdir(f"{out}/run={r}")) == before[r]
        assert os.path.getmtime(f"{out}/run={r}/_SUCCESS") == mtimes[r]
    assert os.listdir(f"{out}/run=2") == []
    retried = [n for n in os.listdir(out) if n.startswith("run=2.retry-")]
    assert len(retried) == 1
    fresh = sorted(tuple(r) for r in jobs.repeat_reduction_job(spark, obs, f"{scratch_dir}/fresh", runs=3, **params).collect())
    assert again == fresh
    back = jobs.read_reducts(spark, out, 3)
    assert sorted((r["run"], r["attr"]) for r in back.collect()) == again


def test_reduction_job_writes_every_product(spark, data_root, scratch_dir):
    obs = read_observations(spark, f"{data_root}/sf0.001/observations.parquet")
    out = f"{scratch_dir}/job"
    result = jobs.reduce_attributes_job(spark, obs, out, block_size=4, iterations=2, candidates=list(range(16)))
    assert set(os.listdir(out)) >= {"invalid", "blocks", "picks", "result"}
    picks = spark.read.parquet(f"{out}/picks")
    assert picks.select("iteration").distinct().count() == 2
    assert {r["attr"] for r in result.collect()} <= set(range(16))
    from roughspark.sources.observations import decision_table

    assert spark.read.parquet(f"{out}/invalid").count() == obs.count() - decision_table(obs).count()


def test_space_candidates_written_as_first_lines(spark, scratch_dir):
    cands = spark.createDataFrame([(7, 3), (7, 1), (7, 12), (9, 0)], "space_id long, attr int")
    out = f"{scratch_dir}/spaces"
    jobs.write_space_candidates(cands, out)
    lines = {}
    for name in os.listdir(out):
        if name.startswith("space_id="):
            files = [f for f in os.listdir(f"{out}/{name}") if f.startswith("part-")]
            assert len(files) == 1
            with open(f"{out}/{name}/{files[0]}") as fh:
                lines[name] = fh.readline().strip()
    assert lines == {"space_id=7": "1,3,12", "space_id=9": "0"}


def test_load_job_keeps_good_lines_and_quarantines_bad_ones(spark, scratch_dir):
    good = "2," + ",".join(["1.5"] * 64)
    lines = spark.createDataFrame(
        [(1, "a.csv", 1, good), (2, "a.csv", 2, ""), (3, "a.csv", 3, "2,x"), (4, "b.csv", 1, good)],
        "line_id long, file_name string, line_no int, line string",
    )
    out = f"{scratch_dir}/load"
    table = jobs.load_decision_csv_job(spark, lines, out)
    assert sorted(r["line_id"] for r in table.collect()) == [1, 4]
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r["line_id"], r["reason"]) for r in bad] == [(3, "field_count")]


def test_select_and_reduce_writes_candidate_line(spark, data_root, scratch_dir):
    obs = read_observations(spark, f"{data_root}/sf0.001/observations.parquet")
    out = f"{scratch_dir}/sel"
    result = {r["attr"] for r in jobs.select_and_reduce_job(spark, obs, out, threshold=0.8, block_size=4, iterations=2).collect()}
    line = spark.read.text(f"{out}/candidates").collect()
    assert len(line) == 1
    cands = [int(x) for x in line[0]["value"].split(",")]
    assert cands == sorted(cands) and result <= set(cands)


def test_other_parameters_are_refused_for_the_same_folder(spark, data_root, scratch_dir):
    obs = read_observations(spark, f"{data_root}/sf0.001/observations.parquet")
    params = dict(runs=1, iterations=1, candidates=[1, 2])
    assert jobs.repeat_reduction_job(spark, obs, scratch_dir, seed=1, **params).count() == 2
    with pytest.raises(ValueError, match="other parameters"):
        jobs.repeat_reduction_job(spark, obs, scratch_dir, seed=2, **params)


def test_reduction_from_text_files(spark, scratch_dir):
    """The lines are made up for the test: good, blank, bad, and one that only a line feed would end."""
    os.makedirs(f"{scratch_dir}/in/deeper")
    with open(f"{scratch_dir}/in/a.csv", "w", newline="") as f:
        f.write("0,1,5,0\r\n1,2,5,0\n\n1,2,5\r7\n")
    with open(f"{scratch_dir}/in/deeper/b.csv", "w", newline="") as f:
        f.write("0,1,6,0\n1,3,6,x")
    with open(f"{scratch_dir}/ids.txt", "w") as f:
        f.write("1, 0,1,77\n2\n")
    out = f"{scratch_dir}/out"
    params = dict(runs=2, block_size=2, iterations=1, n_attrs=3)
    found = jobs.reduce_files_job(spark, f"{scratch_dir}/in", f"{scratch_dir}/ids.txt", out, **params).orderBy("run")
    assert [tuple(r) for r in found.collect()] == [(r, 3, 2, [0, 1], [0]) for r in range(2)]
    assert [r["attr"] for r in jobs.read_ids(spark, f"{out}/run=1").collect()] == [0]
    work = next(n for n in os.listdir(f"{out}/_work") if n.startswith("lines-"))
    bad = spark.read.parquet(f"{out}/_work/{work}").where("status = 'bad'").collect()
    assert sorted((os.path.basename(r["file_name"]), r["reason"]) for r in bad) == [
        ("a.csv", "field_count"),
        ("b.csv", "not_a_number"),
    ]
    with open(f"{scratch_dir}/none.txt", "w") as f:
        f.write("\n3\n")
    with pytest.raises(ValueError, match="no attributes"):
        jobs.reduce_files_job(spark, f"{scratch_dir}/in", f"{scratch_dir}/none.txt", f"{scratch_dir}/no", **params)
