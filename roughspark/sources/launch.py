"""Job requests given as positional arguments, and the status log of their runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roughspark.functions.text import INT_TOKEN

# Defaults of the numeric job arguments, in argument order after the paths.
DEFAULTS = (("block_size", 1), ("iterations", 10), ("buckets", 10), ("runs", 5))
# Run numbers of a request that are expanded together.
RUNS_STEP = 65_536


def _int_arg(args: Column, index: int, default: int) -> Column:
    raw = F.get(args, index)
    parsed = F.when(raw.rlike(INT_TOKEN), raw.try_cast("int"))
    return F.coalesce(parsed, F.lit(default))


def resolve_launch_args(requests: DataFrame) -> DataFrame:
    """One row per request with its paths, numeric parameters and ``runnable``.

    ``args`` are ``[data_path, candidate_path, output_prefix, block_size,
    iterations, buckets, runs]``.  A missing or unparsable number (anything
    but an optional sign and digits that fits a 32-bit int) takes its default;
    further arguments are ignored.  A request is runnable when all three paths
    are present and all four numbers are at least 1.
    """
    args = F.col("args")
    paths = [F.get(args, 0).alias("data_path"), F.get(args, 1).alias("candidate_path"), F.get(args, 2).alias("output_prefix")]
    numbers = [_int_arg(args, 3 + i, d).alias(name) for i, (name, d) in enumerate(DEFAULTS)]
    out = requests.select("request_id", *paths, *numbers)
    runnable = F.lit(True)
    for c in ("data_path", "candidate_path", "output_prefix"):
        runnable = runnable & F.col(c).isNotNull()
    for name, _ in DEFAULTS:
        runnable = runnable & (F.col(name) >= 1)
    return out.withColumn("runnable", runnable)


def finished_runs(run_log: DataFrame) -> DataFrame:
    """``request_id, run`` of runs with a ``finished`` event (status trimmed, any case)."""
    done = F.lower(F.trim(F.col("status"))) == "finished"
    return run_log.where(done).select("request_id", "run").distinct()


def pending_runs(requests: DataFrame, run_log: DataFrame) -> DataFrame:
    """``request_id, run``: runs of runnable requests that never finished.

    Each runnable request expands to runs ``0..runs-1``; events of unknown
    requests or out-of-range runs simply never match.
    """
    resolved = resolve_launch_args(requests).where("runnable")
    # Two steps, so that no row ever holds all run numbers of a large request.
    starts = resolved.select("request_id", "runs", F.explode(F.sequence(F.lit(0), F.col("runs") - 1, F.lit(RUNS_STEP))).alias("start"))
    last = F.least(F.col("start") + F.lit(RUNS_STEP - 1).cast("long"), F.col("runs").cast("long") - 1).cast("int")
    expected = starts.select("request_id", F.explode(F.sequence(F.col("start"), last)).alias("run"))
    return expected.join(finished_runs(run_log), ["request_id", "run"], "left_anti")
