"""Incremental reports over observations arriving as files.

Every report is a Structured Streaming query over the observation files of
a landing folder, with its progress in a checkpoint folder: a restart
resumes after the last committed micro-batch, so no row is counted twice or
lost.

Counts, firsts, minima and maxima of two sets of rows can be joined into those
of both.  Each micro-batch therefore writes only what its own rows add, to a
new folder named ``batch_<id>_<token>``, and readers join the folders.  A day
or class without new rows is never written again, a late row still counts for
its own day, and no state has to be kept in memory between micro-batches.
Every ``MERGED`` micro-batches their folders are joined into one, so readers
open few.  Nothing is ever deleted or overwritten: a micro-batch that failed
is written again under a new token, and a finished one is not repeated.
The coded-row sink appends through Spark's file sink, whose commit log makes
it exactly-once.

Bins are given, not fitted: codes use a ``Bins`` model from an earlier batch
fit (``lo`` and ``width`` per attribute), so a row's code never changes as
more rows arrive.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roughspark.functions.times import arrived_within, utc_date
from roughspark.functions.validity import REASON_VALID, observation_reason
from roughspark.operators.bins import N_ATTRS, Bins, code_array
from roughspark.sources.files import is_committed, list_folders
from roughspark.sources.observations import OBSERVATIONS_SCHEMA

# Hidden files, whose names start with "_" or ".", are never read.
DEFAULT_PATTERN = "*"
# Micro-batches whose folders are joined into one.
MERGED = 100


def observation_stream(
    spark: SparkSession,
    source: str,
    pattern: str = DEFAULT_PATTERN,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of observation rows from the Parquet file or folder ``source``, explicit schema.

    A folder may hold any number of part files.  Files are taken in arrival (modification) order.
    """
    reader = spark.readStream.schema(OBSERVATIONS_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # As a pattern, the source may be a single file; as a plain path it would have to be a folder.
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")


def _with_reason(rows: DataFrame, n_attrs: int) -> DataFrame:
    return rows.withColumn("reason", observation_reason(F.col("label"), F.col("features"), n_attrs))


def _keyed(rows: DataFrame, bins: Bins, attrs: list[int]) -> DataFrame:
    """Add ``_key``: the codes of ``attrs`` in ascending attribute order."""
    ids = sorted(set(attrs))
    keep = [c for c in rows.columns if c != "features"]
    return code_array(rows, bins, ids, keep=keep).withColumnRenamed("codes", "_key")


def _measure(column: str) -> Column | None:
    """How the values of one column are joined for equal keys; none for a column of the key."""
    if column == "n":
        return F.sum(column).alias(column)
    if column == "first_loaded" or column.startswith("lo_"):
        return F.min(column).alias(column)
    return F.max(column).alias(column) if column.startswith("hi_") else None


def _joined(parts: DataFrame) -> DataFrame:
    """One row per key from the results of several sets of rows."""
    measures = {c: _measure(c) for c in parts.columns}
    keys = [c for c, m in measures.items() if m is None]
    return parts.groupBy(*keys).agg(*[m for m in measures.values() if m is not None])


def _finished(spark: SparkSession, out_dir: str, kind: str) -> dict[int, str]:
    """The committed folders of a kind, by number."""
    names = [n for n in list_folders(spark, out_dir) if n.startswith(f"{kind}_")]
    return {int(n.split("_")[1]): f"{out_dir}/{n}" for n in names if is_committed(spark, f"{out_dir}/{n}")}


def _add_batch(batch: DataFrame, number: int, summary: Callable[[DataFrame], DataFrame], out_dir: str) -> None:
    spark = batch.sparkSession

    def write_once(kind: str, i: int, result: Callable[[], DataFrame]) -> None:
        if i not in _finished(spark, out_dir, kind):
            result().write.parquet(f"{out_dir}/{kind}_{i:012d}_{uuid.uuid4().hex[:12]}")

    write_once("batch", number, lambda: summary(batch))
    group, place = divmod(number, MERGED)
    if place == MERGED - 1:
        single = _finished(spark, out_dir, "batch")
        parts = [single[i] for i in range(number - place, number + 1)]
        write_once("merged", group, lambda: _joined(spark.read.parquet(*parts)))


def run_state_query(rows: DataFrame, summary: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint: str) -> None:
    """Add the ``summary`` of all new rows of a stream to ``out_dir``, to the end of the available input.

    ``summary`` is one of the functions below.  The checkpoint makes a later
    call resume where this one stopped.
    """
    sink = rows.writeStream.foreachBatch(lambda batch, number: _add_batch(batch, number, summary, out_dir))
    sink.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def latest_state(spark: SparkSession, out_dir: str, schema: str | None = None) -> DataFrame:
    """The result over all rows that ``run_state_query`` has finished.

    With none finished yet, an empty frame of ``schema`` (required then).
    """
    merged = _finished(spark, out_dir, "merged")
    single = [path for i, path in _finished(spark, out_dir, "batch").items() if i // MERGED not in merged]
    if not merged and not single:
        if schema is None:
            raise FileNotFoundError(f"no committed state under {out_dir}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema else spark.read
    return _joined(reader.parquet(*merged.values(), *single))


# ---------------------------------------------------------------- reports


def attribute_ranges_summary(rows: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """Per reason: row count, and per-attribute min/max over valid rows."""
    rows = _with_reason(rows, n_attrs)
    valid = F.col("reason") == REASON_VALID
    aggs = [F.count(F.lit(1)).alias("n")]
    for a in range(n_attrs):
        v = F.when(valid, F.get(F.col("features"), a))
        aggs += [F.min(v).alias(f"lo_{a}"), F.max(v).alias(f"hi_{a}")]
    return rows.groupBy("reason").agg(*aggs)


def ranges_from_state(state: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """``attr, lo, hi`` from the state."""
    valid = state.where(F.col("reason") == REASON_VALID)
    structs = [
        F.struct(F.lit(a).alias("attr"), F.col(f"lo_{a}").alias("lo"), F.col(f"hi_{a}").alias("hi"))
        for a in range(n_attrs)
    ]
    return valid.select(F.inline(F.array(*structs)))


def class_label_summary(rows: DataFrame, bins: Bins, attrs: list[int], n_attrs: int = N_ATTRS) -> DataFrame:
    """``key, label -> n, first_loaded`` over valid rows."""
    rows = _keyed(_with_reason(rows, n_attrs).where(F.col("reason") == REASON_VALID), bins, attrs)
    return rows.select(
        F.col("_key").alias("key"), (F.col("label") + F.lit(0.0)).alias("label"), "loaded_at"
    ).groupBy("key", "label").agg(
        F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("first_loaded")
    )


CLASS_LABEL_SCHEMA = "key array<int>, label double, n bigint, first_loaded timestamp"


def class_counts_from_state(state: DataFrame) -> DataFrame:
    """``key, n, labels, consistent`` from the per-(class, label) state."""
    return state.groupBy("key").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("labels")
    ).withColumn("consistent", F.col("labels") == 1)


def conflict_onset_from_state(state: DataFrame) -> DataFrame:
    """``key, onset, n`` for classes holding two or more labels.

    The onset is the second-earliest first arrival among the class's labels:
    the first moment two labels were present.
    """
    first = state.groupBy("key").agg(
        F.min(F.struct("first_loaded", "label")).alias("t1"),
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("labels"),
    ).where(F.col("labels") >= 2)
    others = state.join(first.select("key", F.col("t1.label").alias("l1")), "key").where(
        F.col("label") != F.col("l1")
    )
    onset = others.groupBy("key").agg(F.min("first_loaded").alias("onset"))
    return first.join(onset, "key").select("key", "onset", "n")


def daily_class_summary(
    rows: DataFrame, bins: Bins, attrs: list[int], lateness_seconds: int = 86_400, n_attrs: int = N_ATTRS
) -> DataFrame:
    """``day, late, key, label -> n`` over valid rows.

    A row is late when it arrived more than ``lateness_seconds`` after it was
    observed; late rows are counted per day but kept out of the classes.
    """
    rows = _keyed(_with_reason(rows, n_attrs).where(F.col("reason") == REASON_VALID), bins, attrs)
    late = ~arrived_within(F.col("loaded_at"), F.col("observed_at"), lateness_seconds)
    return rows.select(
        utc_date(F.col("observed_at")).alias("day"),
        late.alias("late"),
        F.when(~late, F.col("_key")).alias("key"),
        F.when(~late, F.col("label") + F.lit(0.0)).alias("label"),
    ).groupBy("day", "late", "key", "label").agg(F.count(F.lit(1)).alias("n"))


DAILY_SCHEMA = "day date, late boolean, key array<int>, label double, n bigint"


def daily_dependency_from_state(state: DataFrame) -> DataFrame:
    """``day, rows, late, dependency`` from the per-day class state."""
    counted = state.where(~F.col("late"))
    classes = counted.groupBy("day", "key").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("labels"))
    per_day = classes.groupBy("day").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("labels") == 1, F.col("n")).otherwise(F.lit(0))).alias("dependency"),
    )
    late = state.where(F.col("late")).groupBy("day").agg(F.sum("n").alias("late"))
    return per_day.join(late, "day", "left").select(
        "day",
        F.col("rows").cast("long"),
        F.coalesce("late", F.lit(0)).cast("long").alias("late"),
        F.col("dependency").cast("long"),
    )


def validation_summary(rows: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """``day, reason -> n``; the day is the UTC arrival date."""
    return (
        _with_reason(rows, n_attrs)
        .groupBy(utc_date(F.col("loaded_at")).alias("day"), "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


VALIDATION_SCHEMA = "day date, reason string, n bigint"


def coded_sink(
    stream: DataFrame, bins: Bins, table_dir: str, quarantine_dir: str, checkpoint_dir: str, n_attrs: int = N_ATTRS
) -> None:
    """Append valid rows, coded with the given bins, to a Parquet table; quarantine the rest.

    Both outputs use Spark's file sink, whose commit log makes each row land
    exactly once however often the job is stopped and restarted.
    """
    rows = _with_reason(stream, n_attrs)
    valid = rows.where(F.col("reason") == REASON_VALID)
    coded = code_array(valid, bins, range(bins.n_attrs), keep=["obs_id", "source_id", "observed_at", "label"]).select(
        "obs_id", "source_id", "observed_at", "codes", "label"
    )
    bad = rows.where(F.col("reason") != REASON_VALID).select("obs_id", "loaded_at", "reason")
    q1 = (
        coded.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/coded")
        .trigger(availableNow=True)
        .start(table_dir)
    )
    q2 = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(availableNow=True)
        .start(quarantine_dir)
    )
    q1.awaitTermination()
    q2.awaitTermination()
