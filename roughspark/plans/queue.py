"""Work off all unfinished runs of the job requests, and log what became of each.

The lines of all requests are read and checked once.  Then each request is a
piece of work of its own: its runs start, are computed in one plan, and end as
``finished`` or ``failed``.  A request that fails is logged with its reason and
stops no other.  Calling the function again with the same folder takes up only
the runs that have not finished there.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from roughspark.operators.bins import N_ATTRS
from roughspark.plans.jobs import write_ids
from roughspark.plans.reduction import candidates_frame, reduce_attributes
from roughspark.sources.candidates import read_candidates
from roughspark.sources.csv_lines import classify_lines
from roughspark.sources.files import exists, list_folders
from roughspark.sources.launch import pending_runs, resolve_launch_args

# Requests that are worked on at the same time.
AT_ONCE = 8

EVENTS = (
    "request_id int, run int, status string, logged_at timestamp, output_path string, reason string, "
    "rows long, candidates array<int>, attrs array<int>"
)
TABLE = "label double, features array<double>, folder string"


def folder_of(file_name: Column) -> Column:
    """The file's folder with its last ``/``; null for a name without one."""
    return F.nullif(F.regexp_extract(file_name, r"\A(?s)(.*/)", 1), F.lit(""))


def read_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The events that ``run_pending_requests`` logged in ``out_dir``."""
    folders = [f"{out_dir}/run_log/{name}" for name in list_folders(spark, f"{out_dir}/run_log")]
    return spark.read.schema(EVENTS).parquet(*folders) if folders else spark.createDataFrame([], EVENTS)


def _log(spark: SparkSession, out_dir: str, events: list[tuple]) -> None:
    """Write the events to a folder of their own, so that writers never meet."""
    numbers, text, ids = pa.int32(), pa.string(), pa.list_(pa.int32())
    kinds = (numbers, numbers, text, text, text, pa.int64(), ids, ids)
    names = ("request_id", "run", "status", "output_path", "reason", "rows", "candidates", "attrs")
    rows = spark.createDataFrame(pa.table([pa.array(c, k) for c, k in zip(zip(*events), kinds)], names))
    rows.coalesce(1).withColumn("logged_at", F.current_timestamp()).write.parquet(f"{out_dir}/run_log/{uuid.uuid4().hex}")


def run_pending_requests(
    spark: SparkSession,
    requests: DataFrame,
    run_log: DataFrame,
    candidate_files: DataFrame,
    lines: DataFrame,
    out_dir: str,
    *,
    seed: int = 42,
    n_attrs: int = N_ATTRS,
) -> DataFrame:
    """``request_id, run, status, rows, candidates, attrs``: one row for each run that ``run_log`` leaves unfinished.

    A line belongs to a request if the request's data path ends with the
    folder of the line's file.  The candidates are those of the candidate file
    whose number the candidate path names (``file-7.txt``, also ``file-07.txt``).
    Bins are fitted on the request's good lines.  A run without a good line or
    a candidate fails, as does one that raises an error.

    Writes below ``out_dir``: ``quarantine`` (bad lines with reasons),
    ``request=<id>/run=<r>`` (the ids of a finished run, one per line, also if
    there are none) and ``run_log`` (start and outcome of each run).
    """
    asked = pending_runs(requests, run_log)
    logged = read_events(spark, out_dir)
    todo = asked.join(logged.where("status = 'finished'"), ["request_id", "run"], "left_anti")
    queue = _queue(requests, todo, read_candidates(candidate_files, n_attrs))
    if queue:
        table = _load_lines(spark, lines, queue, f"{out_dir}/quarantine/{uuid.uuid4().hex}", f"{out_dir}/_lines/{uuid.uuid4().hex}", n_attrs)
        with ThreadPoolExecutor(AT_ONCE) as workers:
            list(workers.map(lambda request: _work_off(spark, request, table, out_dir, seed, n_attrs), queue))
    ends = read_events(spark, out_dir).where("status <> 'started'")
    last = ends.groupBy("request_id", "run").agg(F.max_by(F.struct("status", "rows", "candidates", "attrs"), "logged_at").alias("end"))
    return asked.join(last, ["request_id", "run"]).select("request_id", "run", "end.*")


def _queue(requests: DataFrame, todo: DataFrame, candidates: DataFrame) -> list[Row]:
    """Requests with their unfinished runs and at most ``n_attrs`` candidates each, as parameters for the driver."""
    number = F.regexp_extract("candidate_path", r"file-([0-9]+)\.txt\z", 1).try_cast("int").alias("file_id")
    ids = candidates.groupBy("file_id").agg(F.sort_array(F.collect_list("attr")).alias("candidates"))
    runs = todo.groupBy("request_id").agg(F.sort_array(F.collect_list("run")).alias("pending"))
    found = resolve_launch_args(requests).select("*", number).join(runs, "request_id").join(ids, "file_id", "left")
    return found.orderBy("request_id").collect()


def _path_ends(path: str) -> list[str]:
    """Every end of the path: a folder matches if it is one of them."""
    return [path[i:] for i in range(len(path))]


def _load_lines(
    spark: SparkSession, lines: DataFrame, queue: list[Row], bad: str, good: str, n_attrs: int
) -> DataFrame:
    """Check the lines of all queued requests once, and write them by folder."""
    ends = sorted({end for request in queue for end in _path_ends(request.data_path) if end.endswith("/")})
    wanted = spark.createDataFrame([(e,) for e in ends], "folder string")
    own = lines.withColumn("folder", folder_of(F.col("file_name"))).join(wanted, "folder", "left_semi")
    checked = classify_lines(own, n_attrs)
    checked.where("status = 'bad'").select("file_name", "line_no", "reason", "line").write.parquet(bad)
    checked.where("status = 'good'").select("label", "features", "folder").write.partitionBy("folder").parquet(good)
    return spark.read.schema(TABLE).parquet(good)


def _work_off(spark: SparkSession, request: Row, table: DataFrame, out_dir: str, seed: int, n_attrs: int) -> None:
    """Compute and log the unfinished runs of one request."""
    ids = request.candidates or []
    folder = f"{out_dir}/request={request.request_id}"
    paths = {run: f"{folder}/run={run}" for run in request.pending}
    _log(spark, out_dir, [(request.request_id, r, "started", p, None, None, ids, None) for r, p in paths.items()])
    n, reason, kept = 0, None, {run: [] for run in request.pending}
    try:
        rows = table.where(F.col("folder").isin(_path_ends(request.data_path))).drop("folder")
        n = rows.count()
        if not n or not ids:
            reason = "no good line" if not n else "no candidate"
        else:
            reduction = reduce_attributes(
                rows,
                candidates=ids,
                block_size=request.block_size,
                iterations=request.iterations,
                buckets=request.buckets,
                run_ids=request.pending,
                seed=seed,
                n_attrs=n_attrs,
            )
            # At most one row for each run and candidate.
            for run, attr in reduction.result.select("run", "attr").collect():
                kept[run].append(attr)
            for run, path in paths.items():
                if exists(spark, path):  # left incomplete by a stop
                    paths[run] = path = f"{path}.retry-{uuid.uuid4().hex[:12]}"
                write_ids(candidates_frame(spark, kept[run]), path)
    except Exception as error:
        # Whatever goes wrong with a request is logged and must not stop the others.
        reason = f"{type(error).__name__}: {error}"[:1000]
    status = "failed" if reason else "finished"
    _log(
        spark,
        out_dir,
        [(request.request_id, r, status, p, reason, n, ids, [] if reason else sorted(kept[r])) for r, p in paths.items()],
    )
