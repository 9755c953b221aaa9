"""Session-level helpers: the shared checkpoint folder and job output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.roughspark.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the cluster.

    The folder comes from the session (``SparkContext.setCheckpointDir`` or
    the ``spark.checkpoint.dir`` setting).  Lineage is only cut in a shared,
    reliable folder, so on a cluster a missing setting is an error rather
    than a silent fall back to a machine-local directory.  A ``local[...]``
    session runs on one machine, whose disk is then the shared storage, and
    gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="roughspark-checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store) before running iterative jobs"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs without an explicit output path write.

    ``spark.roughspark.output.dir`` wins; otherwise a ``jobs`` folder beside
    the checkpoints is used, so outputs also land on shared storage.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/jobs"


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused output folder for one execution of the job ``name``."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over the cluster before an expanding step.

    A small Parquet file is one partition, so a step that multiplies rows
    (one record per block, per attribute) would run in a single task.  When
    the input has fewer partitions than the session's parallelism it is
    redistributed round-robin; a large input, already split into many scan
    partitions, is left as it is and costs no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
