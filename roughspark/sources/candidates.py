"""Candidate attribute lists: the first line of a text file, comma-separated ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roughspark.functions.text import ID_TOKEN, drop_trailing_cr

N_ATTRS = 64

CANDIDATE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.IntegerType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)


def read_candidate_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of candidate-file lines (Parquet) with an explicit schema."""
    return spark.read.schema(CANDIDATE_FILES_SCHEMA).parquet(path)


def read_candidate_text(spark: SparkSession, path: str) -> DataFrame:
    """The first line of a candidate text file, as ``file_id, line_no, text``."""
    lines = spark.read.text(path, lineSep="\n").select("value", "_metadata.file_block_start")
    # Lines of one piece of a file are numbered in their order.
    start = lines.where("file_block_start = 0").withColumn("place", F.monotonically_increasing_id())
    text = start.agg(F.min_by("value", "place").alias("text"))
    return text.select(F.lit(0).alias("file_id"), F.lit(1).alias("line_no"), "text")


def candidate_tokens(files: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """``file_id, token, attr``: the tokens of each file's first line.

    Only the line with the smallest ``line_no`` counts.  Tokens are trimmed of
    spaces and empty ones dropped.  ``attr`` is the id for a token that is an
    optional sign and digits with a value in ``0..n_attrs-1``, else null.
    """
    first = files.groupBy("file_id").agg(F.min_by("text", "line_no").alias("text"))
    tokens = first.select(
        "file_id", F.explode(F.split(drop_trailing_cr(F.col("text")), ",", -1)).alias("token")
    ).select("file_id", F.trim("token").alias("token"))
    tokens = tokens.where(F.col("token") != "")
    value = F.when(F.col("token").rlike(ID_TOKEN), F.col("token").try_cast("int"))
    attr = F.when(value.between(0, n_attrs - 1), value)
    return tokens.select("file_id", "token", attr.alias("attr"))


def read_candidates(files: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """``file_id, attr``: the distinct valid ids of each file's first line."""
    return (
        candidate_tokens(files, n_attrs)
        .where(F.col("attr").isNotNull())
        .select("file_id", "attr")
        .distinct()
    )


def rejected_tokens(files: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """``file_id, token, n``: first-line tokens that are not attribute ids."""
    return (
        candidate_tokens(files, n_attrs)
        .where(F.col("attr").isNull())
        .groupBy("file_id", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def candidates_of(files: DataFrame, file_id: int | None, n_attrs: int = N_ATTRS) -> DataFrame | None:
    """The ``attr`` column of one file's candidates; ``None`` (all attributes) when no file is named."""
    if file_id is None:
        return None
    return read_candidates(files.where(F.col("file_id") == file_id), n_attrs).select("attr")
