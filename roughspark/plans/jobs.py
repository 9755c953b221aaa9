"""Reduction jobs that read inputs, write every product and can be resumed.

Each job writes into an output folder it is given.  Nothing is deleted or
overwritten: a result folder is written once (``errorifexists``), and a
folder is complete when Spark's ``_SUCCESS`` marker is present.  Results are
read back from the written files, which also cuts the lineage, so a lost
executor never forces the search to be recomputed for a later step.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roughspark.operators.bins import N_ATTRS
from roughspark.operators.blocks import intersect_reducts, union_reducts
from roughspark.operators.cosine import column_cosine
from roughspark.operators.groups import group_candidates, star_groups, threshold_edges
from roughspark.plans.reduction import candidate_ids, reduce_attributes
from roughspark.session import reliable_checkpoint
from roughspark.sources.candidates import read_candidate_text, read_candidates
from roughspark.sources.csv_lines import classify_lines, good_rows, quarantine, read_export_files
from roughspark.sources.files import exists, is_committed, list_folders
from roughspark.sources.observations import decision_table, invalid_rows


# ------------------------------------------------------------------ id files


def write_ids(ids: DataFrame, path: str) -> None:
    """Write ids (column ``attr``) ascending, one per line, in a single file.

    The folder is created even when there are no ids.  Existing output makes
    the write fail instead of mixing results.
    """
    (
        ids.select(F.col("attr").cast("int").alias("attr"))
        .repartition(1)
        .sortWithinPartitions("attr")
        .select(F.col("attr").cast("string").alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``attr, line_no`` read back from an id folder written by ``write_ids``."""
    files = spark.read.text(path, wholetext=True)
    lines = files.select(F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
    return lines.where(F.col("line") != "").select(
        F.col("line").cast("int").alias("attr"), (F.col("pos") + 1).cast("int").alias("line_no")
    )


def write_candidate_line(ids: DataFrame, path: str) -> None:
    """Write ids (column ``attr``) as one ascending, comma-separated line."""
    line = ids.agg(F.array_sort(F.collect_list(F.col("attr").cast("int"))).alias("ids")).select(
        F.array_join("ids", ",").alias("value")
    )
    line.repartition(1).write.mode("errorifexists").text(path)


# --------------------------------------------------------------- reductions


def _write_products(red, out_dir: str) -> DataFrame:
    """Write layout and picks; return the picks read back from storage."""
    red.layout.write.mode("errorifexists").parquet(f"{out_dir}/blocks")
    red.picks.write.mode("errorifexists").parquet(f"{out_dir}/picks")
    return red.picks.sparkSession.read.parquet(f"{out_dir}/picks")


def reduce_attributes_job(
    spark: SparkSession,
    observations: DataFrame,
    out_dir: str,
    *,
    candidates=None,
    block_size: int = 1,
    iterations: int = 10,
    buckets: int = 10,
    seed: int = 42,
    n_attrs: int = N_ATTRS,
) -> DataFrame:
    """One reduction run from raw observations to a written attribute list.

    Writes ``invalid`` (rows set aside, with reasons), ``blocks`` (every
    iteration's layout), ``picks`` (every block's picked reduct) and
    ``result`` (ids ascending, one per line).  Returns ``attr`` read back.
    """
    invalid_rows(observations, n_attrs).write.mode("errorifexists").parquet(f"{out_dir}/invalid")
    table = decision_table(observations, n_attrs)
    red = reduce_attributes(
        table,
        candidates=candidates,
        block_size=block_size,
        iterations=iterations,
        buckets=buckets,
        seed=seed,
        n_attrs=n_attrs,
    )
    picks = _write_products(red, out_dir)
    result = intersect_reducts(union_reducts(picks), iterations).where(F.col("run") == 0)
    write_ids(result, f"{out_dir}/result")
    return read_ids(spark, f"{out_dir}/result").select("attr")


def _run_folder(spark: SparkSession, out_dir: str, run: int) -> str | None:
    """The committed folder of ``run``, if any (``run=<r>`` or a retry beside it)."""
    names = [n for n in list_folders(spark, out_dir) if n == f"run={run}" or n.startswith(f"run={run}.retry-")]
    for name in sorted(names, key=lambda n: (n != f"run={run}", n)):
        if is_committed(spark, f"{out_dir}/{name}"):
            return f"{out_dir}/{name}"
    return None


def completed_runs(spark: SparkSession, out_dir: str, runs: int) -> dict[int, str]:
    """``run -> folder`` of the runs whose result folder is complete."""
    done = {}
    for r in range(runs):
        folder = _run_folder(spark, out_dir, r)
        if folder:
            done[r] = folder
    return done


def _keep_parameters(spark: SparkSession, out_dir: str, parameters: dict) -> None:
    """Store a job's parameters with its output, or refuse if others are stored there."""
    text, folder = json.dumps(parameters, sort_keys=True), f"{out_dir}/_parameters"
    stored = [f"{folder}/{name}" for name in list_folders(spark, folder) if is_committed(spark, f"{folder}/{name}")]
    for path in stored:
        if (found := spark.read.text(path).first()[0]) != text:
            raise ValueError(f"{out_dir} holds runs with other parameters: {found}")
    if not stored:
        row = spark.range(1).select(F.lit(text).alias("value"))
        row.write.text(f"{folder}/{uuid.uuid4().hex[:12]}")


def repeat_reduction(
    spark: SparkSession,
    table: DataFrame,
    out_dir: str,
    *,
    runs: int = 5,
    candidates=None,
    block_size: int = 1,
    iterations: int = 10,
    buckets: int = 10,
    seed: int = 42,
    n_attrs: int = N_ATTRS,
) -> DataFrame:
    """Independent runs over the same decision table and candidates, one folder per run.

    A run's folder is ``run=<r>`` with its ids ascending, one per line.  On a
    restart only runs without a complete folder are computed; complete runs
    are never touched.  A folder left incomplete by a stop is left in place
    and the rerun writes ``run=<r>.retry-<token>`` beside it.  All pending
    runs are searched in one plan.  A folder that holds runs with other
    parameters is refused.  Returns ``run, attr`` of all runs.
    """
    if int(runs) < 1:
        raise ValueError("runs must be at least 1")
    ids = candidate_ids(candidates, n_attrs)
    parameters = dict(block_size=block_size, iterations=iterations, buckets=buckets, seed=seed, n_attrs=n_attrs)
    _keep_parameters(spark, out_dir, {**parameters, "candidates": ids})
    done = completed_runs(spark, out_dir, runs)
    pending = [r for r in range(runs) if r not in done]
    if pending:
        token = uuid.uuid4().hex[:12]
        work = f"{out_dir}/_work/{token}"
        red = reduce_attributes(table, candidates=ids, run_ids=pending, **parameters)
        picks = _write_products(red, work)
        results = intersect_reducts(union_reducts(picks), iterations)
        results.write.parquet(f"{work}/results")
        staged = spark.read.parquet(f"{work}/results")
        for r in pending:
            target = f"{out_dir}/run={r}"
            if exists(spark, target):
                target = f"{out_dir}/run={r}.retry-{token}"
            write_ids(staged.where(F.col("run") == r), target)
            done[r] = target
    frames = [read_ids(spark, done[r]).select(F.lit(r).alias("run"), "attr") for r in range(runs)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def repeat_reduction_job(
    spark: SparkSession, observations: DataFrame, out_dir: str, *, runs: int = 5, n_attrs: int = N_ATTRS, **parameters
) -> DataFrame:
    """``repeat_reduction`` on raw observations; rows set aside are written below ``_work``, with reasons."""
    if len(completed_runs(spark, out_dir, runs)) < runs:
        invalid_rows(observations, n_attrs).write.parquet(f"{out_dir}/_work/invalid-{uuid.uuid4().hex[:12]}")
    return repeat_reduction(spark, decision_table(observations, n_attrs), out_dir, runs=runs, n_attrs=n_attrs, **parameters)


def reduce_files_job(
    spark: SparkSession,
    exports: str,
    candidates: str,
    out_dir: str,
    *,
    runs: int = 5,
    n_attrs: int = N_ATTRS,
    **parameters,
) -> DataFrame:
    """``run, rows, bad_lines, candidates, attrs`` of repeated runs on a folder of CSV files.

    ``candidates`` is a text file whose first line lists attribute ids.  The
    files are read and checked once: every non-blank line is written with its
    file and, if it is bad, the reason; all good lines take part in the runs.
    Each run's ids are written to ``run=<r>``.
    """
    ids = candidate_ids(read_candidates(read_candidate_text(spark, candidates), n_attrs), n_attrs)
    if not ids:
        raise ValueError(f"{candidates} names no attributes in its first line")
    checked = f"{out_dir}/_work/lines-{uuid.uuid4().hex[:12]}"
    lines = classify_lines(read_export_files(spark, exports), n_attrs).where("status <> 'blank'")
    kept = lines.withColumn("line", F.when(F.col("status") == "bad", F.col("line")))
    kept.write.partitionBy("status").parquet(checked)
    lines = spark.read.schema(kept.schema).parquet(checked)
    rows, bad = lines.agg(F.count_if(F.col("status") == "good"), F.count_if(F.col("status") == "bad")).first()
    table = lines.where("status = 'good'").select("label", "features")
    found = repeat_reduction(spark, table, out_dir, runs=runs, candidates=ids, n_attrs=n_attrs, **parameters)
    attrs = found.groupBy("run").agg(F.sort_array(F.collect_list("attr")).alias("attrs"))
    every = spark.range(runs).select(F.col("id").cast("int").alias("run"))
    empty = F.array().cast("array<int>")
    return every.join(attrs, "run", "left").select(
        "run",
        F.lit(rows).cast("long").alias("rows"),
        F.lit(bad).cast("long").alias("bad_lines"),
        F.array(*map(F.lit, ids)).alias("candidates"),
        F.coalesce("attrs", empty).alias("attrs"),
    )


def read_reducts(spark: SparkSession, out_dir: str, runs: int) -> DataFrame:
    """``run, attr, line_no`` read back from the run folders of ``repeat_reduction_job``."""
    done = completed_runs(spark, out_dir, runs)
    missing = [r for r in range(runs) if r not in done]
    if missing:
        raise FileNotFoundError(f"runs without a complete folder: {missing}")
    frames = [read_ids(spark, done[r]).select(F.lit(r).alias("run"), "attr", "line_no") for r in range(runs)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_reducts(results: DataFrame, out_dir: str, runs: int) -> None:
    """Write ``run, attr`` rows as one folder per run (empty runs included).

    The rows are materialized once in the checkpoint folder, so writing one
    folder per run does not recompute the search for every run.
    """
    results = reliable_checkpoint(results.select("run", "attr"))
    for r in range(runs):
        write_ids(results.where(F.col("run") == r), f"{out_dir}/run={r}")


# ------------------------------------------------------------ candidates


def select_candidates(
    table: DataFrame, threshold: float, seed: int = 42, n_attrs: int = N_ATTRS
) -> DataFrame:
    """``attr``: candidates of a decision table by greedy cosine groups.

    Every attribute in no group is kept, plus one member of each group chosen
    by the seeded order ``md5('rep:seed:attr')``.
    """
    spark = table.sparkSession
    edges = column_cosine(table, n_attrs).withColumn("space_id", F.lit(0).cast("long"))
    groups = star_groups(threshold_edges(edges, threshold)).drop("space_id")
    universe = spark.range(n_attrs).select(F.col("id").cast("int").alias("attr"))
    return group_candidates(groups, universe, seed, space=None)


def select_and_reduce_job(
    spark: SparkSession,
    observations: DataFrame,
    out_dir: str,
    *,
    threshold: float,
    block_size: int = 1,
    iterations: int = 10,
    buckets: int = 10,
    seed: int = 42,
    n_attrs: int = N_ATTRS,
) -> DataFrame:
    """Choose candidates by column similarity, then reduce on those candidates.

    Writes ``candidates`` (one comma-separated line) and ``result`` (ids
    ascending); returns ``attr`` of the result.
    """
    table = decision_table(observations, n_attrs)
    cands = select_candidates(table, threshold, seed, n_attrs)
    write_candidate_line(cands, f"{out_dir}/candidates")
    ids = spark.read.text(f"{out_dir}/candidates").select(
        F.explode(F.split("value", ",")).alias("tok")
    ).where(F.col("tok") != "").select(F.col("tok").cast("int").alias("attr"))
    return reduce_attributes_job(
        spark,
        observations,
        f"{out_dir}/reduction",
        candidates=ids,
        block_size=block_size,
        iterations=iterations,
        buckets=buckets,
        seed=seed,
        n_attrs=n_attrs,
    )


def write_space_candidates(candidates: DataFrame, out_dir: str) -> None:
    """Write each space's candidates as the first line of its own text file.

    One folder per space (``space_id=<id>``), holding one file whose first
    line lists the ids ascending, comma-separated.
    """
    lines = candidates.groupBy("space_id").agg(
        F.array_join(F.array_sort(F.collect_list("attr")), ",").alias("value")
    )
    lines.repartition("space_id").write.mode("errorifexists").partitionBy("space_id").text(out_dir)


# ------------------------------------------------------------------ CSV


def load_decision_csv_job(spark: SparkSession, lines: DataFrame, out_dir: str, n_attrs: int = N_ATTRS) -> DataFrame:
    """Load export lines: good rows to ``table``, bad lines with reasons to ``quarantine``.

    Blank lines are skipped.  Returns the table read back.
    """
    quarantine(lines, n_attrs).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    good_rows(lines, n_attrs).write.mode("errorifexists").parquet(f"{out_dir}/table")
    return spark.read.parquet(f"{out_dir}/table")


def reduce_from_csv_job(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    *,
    candidates=None,
    block_size: int = 1,
    iterations: int = 10,
    buckets: int = 10,
    seed: int = 42,
    n_attrs: int = N_ATTRS,
) -> DataFrame:
    """Raw export lines and a candidate list in, one run's reduct written out."""
    table = load_decision_csv_job(spark, lines, f"{out_dir}/load", n_attrs)
    red = reduce_attributes(
        table,
        candidates=candidates,
        block_size=block_size,
        iterations=iterations,
        buckets=buckets,
        seed=seed,
        n_attrs=n_attrs,
    )
    picks = _write_products(red, out_dir)
    result = intersect_reducts(union_reducts(picks), iterations).where(F.col("run") == 0)
    write_ids(result, f"{out_dir}/result")
    return read_ids(spark, f"{out_dir}/result").select("attr")
