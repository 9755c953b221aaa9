"""Headerless CSV exports of decision rows: ``label,a0,...,a63`` per line.

Lines are validated with column expressions only, so malformed input never
reaches a parser that could throw mid-job.  A line (after dropping one
trailing carriage return) is blank when empty or made of spaces and tabs.
A non-blank line is good when it splits on commas into exactly
``n_attrs + 1`` fields, each of which, trimmed of spaces, is a plain decimal
number with a finite value.  Bad lines get the first reason that applies:
``field_count``, ``not_a_number`` or ``not_finite``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roughspark.functions.text import DECIMAL_TOKEN, drop_trailing_cr, is_blank
from roughspark.functions.validity import finite
from roughspark.session import reliable_checkpoint

N_ATTRS = 64

# Largest list of rejected files broadcast to every task.
MAX_BROADCAST_FILES = 1_000_000

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of raw export lines (Parquet) with an explicit schema."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line`` of the text files in a folder; only a line feed ends a line.

    Large files are read in pieces by several tasks, so lines have no number.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
    return files.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def classify_lines(lines: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """Add ``status`` (blank, good, bad), ``reason``, ``label`` and ``features``.

    ``label`` and ``features`` are set for good lines only.
    """
    clean = drop_trailing_cr(F.col("line"))
    fields = F.transform(F.split(clean, ",", -1), lambda f: F.trim(f))
    numeric = F.forall(fields, lambda f: f.rlike(DECIMAL_TOKEN))
    values = F.transform(fields, lambda f: f.try_cast("double"))
    all_finite = F.forall(values, lambda v: finite(v))
    blank = is_blank(clean)
    reason = (
        F.when(blank, F.lit(None).cast("string"))
        .when(F.size(fields) != n_attrs + 1, F.lit("field_count"))
        .when(~numeric, F.lit("not_a_number"))
        .when(~all_finite, F.lit("not_finite"))
    )
    staged = lines.withColumn("_blank", blank).withColumn("reason", reason)
    status = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("reason").isNull(), F.lit("good"))
        .otherwise(F.lit("bad"))
    )
    staged = staged.withColumn("status", status).drop("_blank")
    parsed = F.when(F.col("status") == "good", values)
    return staged.withColumn("_values", parsed).select(
        *[c for c in lines.columns],
        "status",
        "reason",
        F.get(F.col("_values"), 0).alias("label"),
        F.slice(F.col("_values"), 2, n_attrs).alias("features"),
    )


def good_rows(lines: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """``line_id, label, features`` for every good line; blank and bad lines are left out."""
    return (
        classify_lines(lines, n_attrs)
        .where(F.col("status") == "good")
        .select("line_id", "label", "features")
    )


def quarantine(lines: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """``line_id, file_name, line_no, reason`` for every bad non-blank line."""
    return (
        classify_lines(lines, n_attrs)
        .where(F.col("status") == "bad")
        .select("line_id", "file_name", "line_no", "reason")
    )


def rejected_files(lines: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """``file_name, bad_lines, first_bad_line, first_reason``: files that cannot be loaded whole."""
    bad = classify_lines(lines, n_attrs).where(F.col("status") == "bad")
    return bad.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("bad_lines"),
        F.min("line_no").alias("first_bad_line"),
        F.min_by("reason", "line_no").alias("first_reason"),
    )


def read_whole_files(lines: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """``file_name, line_no, label, features`` from files whose every non-blank line is good.

    A file with any bad line yields no rows, as a strict loader would fail it.
    The bad-file list is an aggregate per file, joined back without a window,
    so one very large file is no hot partition.
    """
    classified = classify_lines(lines, n_attrs)
    # The bad-file list is one name per file, materialized once; it is
    # broadcast when its count is small, otherwise the shuffle join's skew
    # handling splits big files.
    bad_files = reliable_checkpoint(classified.where(F.col("status") == "bad").select("file_name").distinct())
    if bad_files.count() <= MAX_BROADCAST_FILES:
        bad_files = F.broadcast(bad_files)
    return (
        classified.where(F.col("status") == "good")
        .join(bad_files, "file_name", "left_anti")
        .select("file_name", "line_no", "label", "features")
    )


def lines_profile(lines: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """Per file: ``lines, blank, good, bad`` counts and ``has_header``.

    ``has_header`` is true when line 1's first field, trimmed, is ``label``
    in any case.
    """
    classified = classify_lines(lines, n_attrs)
    first_field = F.lower(F.trim(F.split(drop_trailing_cr(F.col("line")), ",", -1).getItem(0)))
    header = (F.col("line_no") == 1) & (first_field == "label")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == "blank", 1)).alias("blank"),
        F.count(F.when(F.col("status") == "good", 1)).alias("good"),
        F.count(F.when(F.col("status") == "bad", 1)).alias("bad"),
        F.coalesce(F.max(header), F.lit(False)).alias("has_header"),
    )


def decision_csv_schema(n_attrs: int = N_ATTRS) -> T.StructType:
    """Explicit schema of a headerless export: the label, then the attributes."""
    return T.StructType(
        [T.StructField("label", T.DoubleType())]
        + [T.StructField(f"a{k}", T.DoubleType()) for k in range(n_attrs)]
    )


def read_decision_csv_files(spark: SparkSession, path: str, n_attrs: int = N_ATTRS) -> DataFrame:
    """Read export files with Spark's CSV reader and an explicit schema, failing fast.

    For trusted exports; untrusted files go through ``read_export_files`` and
    ``classify_lines``.  Returns ``label, features``.
    """
    raw = spark.read.schema(decision_csv_schema(n_attrs)).option("mode", "FAILFAST").csv(path)
    return raw.select("label", F.array(*[F.col(f"a{k}") for k in range(n_attrs)]).alias("features"))
