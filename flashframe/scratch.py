"""Shared scratch space and lineage cutting.

Jobs that write tables or cut lineage put their files under the session's checkpoint
folder (``spark.checkpoint.dir``), which on a cluster is a shared, reliable file system.
A job never picks a machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises if the session has none."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        root = None
    root = root or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a shared folder (HDFS, S3A, NFS)"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/flashframe/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: the plan restarts from files in the checkpoint folder.

    Used before iterative work so that a lost executor recomputes from the checkpoint,
    not from the whole upstream plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def task_count(spark: SparkSession) -> int:
    """Partitions for data spread over the cluster: the larger of the core count and the
    configured shuffle width (``spark.sql.shuffle.partitions``), which a deployment sizes for
    its data volume."""
    cores = 1
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:
        cores = 1
    try:
        width = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    except ValueError:
        width = 1
    return max(cores, width, 1)
