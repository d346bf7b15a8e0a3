"""Shared storage of a session: where checkpoints and job outputs are written.

Jobs cut lineage with reliable checkpoints (never local ones, which die with
an executor) and write their tables under the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets
a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent, a local-mode session gets a fresh private
    folder; any other session must be configured with a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        _ensure_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="scriptorium-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def _ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once into reliable checkpoint files and cut its lineage.

    Used where a plan must not be recomputed: after sampling range bounds for
    keys, and before appending rows derived from the very table being appended to.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows round-robin over the cluster when a scan yields too few partitions.

    Parsing landed bodies is CPU-heavy per row; a small table stored as one
    row group would otherwise be parsed by a single task. Inputs that already
    have enough partitions (any large table) pass through without a shuffle.
    """
    if df.isStreaming:
        return df
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < n:
        return df.repartition(n)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Paths of what ``path`` holds, in name order; none when it does not exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().toString() for s in fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote under :func:`run_dir` and no longer reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
