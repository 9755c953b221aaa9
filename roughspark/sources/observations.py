"""Decision tables from measured observations and other numeric tables.

A decision table has one row per observation: an id, a label and a fixed
number of finite attribute values (``features``).  Rows that break any of
those rules are set aside with a reason instead of failing the job, because
one bad sensor reading must not stop a reduction over billions of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roughspark.functions.validity import REASON_VALID, finite, observation_reason

N_ATTRS = 64

OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Read observation rows from Parquet with an explicit schema."""
    return spark.read.schema(OBSERVATIONS_SCHEMA).parquet(path)


def with_reason(obs: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """Add ``reason``: the first rule the row breaks, or ``'valid'``."""
    return obs.withColumn("reason", observation_reason(F.col("label"), F.col("features"), n_attrs))


def valid_rows(obs: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """Observation rows (all columns) that form a valid decision row."""
    return obs.where(observation_reason(F.col("label"), F.col("features"), n_attrs) == REASON_VALID)


def decision_table(obs: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """Valid rows as ``obs_id, label, features``; repeated vectors stay separate rows."""
    return valid_rows(obs, n_attrs).select("obs_id", "label", "features")


def invalid_rows(obs: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """Rows set aside, with the first reason each one fails."""
    return (
        with_reason(obs, n_attrs)
        .where(F.col("reason") != REASON_VALID)
        .select("obs_id", "reason")
    )


def embedding_table(embeddings: DataFrame, n_attrs: int = N_ATTRS) -> DataFrame:
    """Decision rows from embedding vectors: ``vec_id`` becomes ``obs_id``.

    Floats are widened to doubles; a row needs a non-null label and exactly
    ``n_attrs`` non-null finite values.
    """
    rows = embeddings.select(
        F.col("vec_id").alias("obs_id"),
        F.col("label").cast("double").alias("label"),
        F.col("embedding").cast("array<double>").alias("features"),
    )
    return valid_rows(rows, n_attrs).select("obs_id", "label", "features")


def columns_table(df: DataFrame, attrs: list[str], label: str | Column) -> DataFrame:
    """Decision rows from scalar columns: attribute ``k`` is ``attrs[k]``.

    The label keeps its own type (text labels are compared as text).  Rows with
    a null label or a null or non-finite attribute are left out.
    """
    values = [F.col(c).cast("double") for c in attrs]
    label_col = F.col(label) if isinstance(label, str) else label
    ok = label_col.isNotNull()
    for v in values:
        ok = ok & F.coalesce(finite(v), F.lit(False))
    return df.where(ok).select(F.array(*values).alias("features"), label_col.alias("label"))
