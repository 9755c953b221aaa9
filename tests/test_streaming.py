"""Streaming reports: restarts resume without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import os
import time
from functools import partial

from pyspark.sql import functions as F

from roughspark.operators import bins as binning
from roughspark.operators import classes
from roughspark.sources.observations import OBSERVATIONS_SCHEMA, decision_table, read_observations
from roughspark.streaming import observations as streams


def staged_source(spark, data_root, scratch_dir, parts=3):
    """Split the observations into arrival-ordered files; return (folder, files)."""
    obs = read_observations(spark, f"{data_root}/sf0.001/observations.parquet")
    rows = obs.orderBy("loaded_at", "obs_id").collect()
    chunk = (len(rows) + parts - 1) // parts
    staging = f"{scratch_dir}/staging"
    files = []
    for p in range(parts):
        part = spark.createDataFrame(rows[p * chunk : (p + 1) * chunk], obs.schema)
        part.coalesce(1).write.parquet(f"{staging}/{p}")
        name = [f for f in os.listdir(f"{staging}/{p}") if f.endswith(".parquet")][0]
        files.append((f"{staging}/{p}/{name}", f"observations-{p}.parquet"))
    source = f"{scratch_dir}/landing"
    os.makedirs(source)
    return obs, source, files


def arrive(source, files):
    for src, name in files:
        os.link(src, f"{source}/{name}")
        time.sleep(0.01)


def test_ranges_and_validation_resume_after_restart(spark, data_root, scratch_dir):
    obs, source, files = staged_source(spark, data_root, scratch_dir)
    state, ck = f"{scratch_dir}/state", f"{scratch_dir}/ck"
    vstate, vck = f"{scratch_dir}/vstate", f"{scratch_dir}/vck"
    arrive(source, files[:2])
    for _ in range(2):  # a second start with no new files changes nothing
        streams.run_state_query(streams.observation_stream(spark, source), streams.attribute_ranges_summary, state, ck)
        streams.run_state_query(streams.observation_stream(spark, source), streams.validation_summary, vstate, vck)
    arrive(source, files[2:])
    streams.run_state_query(streams.observation_stream(spark, source), streams.attribute_ranges_summary, state, ck)
    streams.run_state_query(streams.observation_stream(spark, source), streams.validation_summary, vstate, vck)
    got = sorted(tuple(r) for r in streams.ranges_from_state(streams.latest_state(spark, state)).collect())
    want = sorted(tuple(r) for r in binning.attribute_ranges(decision_table(obs)).collect())
    assert got == want
    counts = streams.latest_state(spark, vstate, streams.VALIDATION_SCHEMA)
    assert counts.agg(F.sum("n")).first()[0] == obs.count()


def test_class_counts_and_coded_sink_exactly_once(spark, data_root, scratch_dir):
    obs, source, files = staged_source(spark, data_root, scratch_dir)
    table = decision_table(obs)
    bins = binning.fit_bin_model(table, 10)
    attrs = [3, 17, 40]
    state, ck = f"{scratch_dir}/state", f"{scratch_dir}/ck"
    coded, quarantine, cks = f"{scratch_dir}/coded", f"{scratch_dir}/quarantine", f"{scratch_dir}/cks"
    for k in (1, 3):
        arrive(source, files[len(os.listdir(source)) : k])
        stream = streams.observation_stream(spark, source)
        streams.run_state_query(stream, partial(streams.class_label_summary, bins=bins, attrs=attrs), state, ck)
        streams.coded_sink(streams.observation_stream(spark, source), bins, coded, quarantine, cks)
    got = sorted(
        (tuple(r["key"]), r["n"], r["labels"], r["consistent"])
        for r in streams.class_counts_from_state(streams.latest_state(spark, state, streams.CLASS_LABEL_SCHEMA)).collect()
    )
    want = sorted((tuple(r["key"]), r["n"], r["labels"], r["consistent"]) for r in classes.equivalence_classes(table, bins, attrs).collect())
    assert got == want
    written = spark.read.parquet(coded)
    assert written.count() == table.count() == written.select("obs_id").distinct().count()
    assert spark.read.parquet(quarantine).count() == obs.count() - table.count()


def test_reports_resume_with_their_stored_bins(spark, data_root, scratch_dir):
    """A later extreme value, in a file of any name, is counted but changes no code."""
    from roughspark import queries

    obs = read_observations(spark, f"{data_root}/sf0.001/observations.parquet")
    folder, out = f"{scratch_dir}/tables/observations.parquet", f"{scratch_dir}/out"
    obs.coalesce(1).write.parquet(folder)
    bins = binning.fit_bin_model(decision_table(obs), 10)
    first = queries.stream_coded_sink_report(spark, f"{scratch_dir}/tables", out)
    n = first.count()
    extreme = decision_table(obs).limit(1).select("obs_id").first().obs_id
    far = F.transform("features", lambda x: x + 1e9)
    late = obs.where(F.col("obs_id") == extreme).withColumns({"features": far, "obs_id": F.lit(-1).cast("long")})
    late.coalesce(1).write.parquet(f"{scratch_dir}/late")
    part = next(f for f in os.listdir(f"{scratch_dir}/late") if f.startswith("part-"))
    with open(f"{scratch_dir}/late/{part}", "rb") as source, open(f"{folder}/late-export", "wb") as target:
        target.write(source.read())
    second = queries.stream_coded_sink_report(spark, f"{scratch_dir}/tables", out)
    assert second.count() == n + 1
    codes = {r.obs_id: r.codes for r in second.select("obs_id", "codes").collect()}
    assert codes == {r.obs_id: r.codes for r in binning.discretize(decision_table(obs.union(late)), bins, ["obs_id"]).collect()}


def test_late_rows_and_conflicts_over_many_batches(spark, scratch_dir, monkeypatch):
    """Each file is a micro-batch, and the results of every two are joined."""
    monkeypatch.setattr(streams, "MERGED", 2)
    start = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)

    def row(i, day, value, label, hours):
        observed = start + dt.timedelta(days=day)
        return i, 1, observed, observed + dt.timedelta(hours=hours), label, [value] * 64

    batches = [
        [row(1, 0, 0.0, 1.0, 1), row(2, 0, 0.0, 1.0, 2), row(3, 0, 9.0, 0.0, 3)],
        [row(4, 1, 0.0, 1.0, 1), row(5, 0, 9.0, 1.0, 24)],
        [row(6, 0, 0.0, 0.0, 25), row(7, 1, 9.0, None, 1)],
        [row(8, 2, 0.0, 0.0, 30)],
        [row(9, 1, 0.0, 1.0, 5)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, OBSERVATIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
    bins = binning.Bins.from_ranges(2, [0.0] * 64, [9.0] * 64)
    found = []
    for summary, result in (
        (streams.daily_class_summary, streams.daily_dependency_from_state),
        (streams.class_label_summary, streams.conflict_onset_from_state),
    ):
        out = f"{scratch_dir}/{len(found)}"
        stream = streams.observation_stream(spark, f"{scratch_dir}/landing", max_files_per_trigger=1)
        streams.run_state_query(stream, partial(summary, bins=bins, attrs=[0, 5]), f"{out}/state", f"{out}/checkpoint")
        assert sorted(n.split("_")[0] for n in os.listdir(f"{out}/state")) == ["batch"] * 5 + ["merged"] * 2
        found.append(result(streams.latest_state(spark, f"{out}/state")))
    daily, onset = found
    assert sorted(map(tuple, daily.collect())) == [(dt.date(2024, 3, 1), 4, 1, 2), (dt.date(2024, 3, 2), 2, 0, 2)]
    hours = (F.unix_timestamp("onset") - int(start.timestamp())) / 3600
    assert sorted(map(tuple, onset.select(hours, "n").collect())) == [(24, 2), (25, 6)]
