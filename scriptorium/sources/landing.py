"""The landing area: selected works stored as JSON, one folder per batch.

Batches live under ``<root>/subject=<slug>/ds=<yyyy-MM-dd>/`` as JSON Lines,
which Spark can split and read in parallel, unlike one single-line array per
batch. The folder layout makes a batch a partition, so reading one subject and
day touches only its folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.schemas import WORK, WORK_FIELDS

LANDING = T.StructType(WORK.fields + [T.StructField("subject", T.StringType()), T.StructField("ds", T.DateType())])
"""Schema of the landing area: the work fields plus the batch partition columns."""


def write_batches(
    rows: DataFrame,
    root: str,
    listed: Iterable[tuple[str, str | dt.date]] = (),
    fmt: str = "json",
) -> None:
    """Write rows partitioned by subject and ds; replace only the batches written or listed.

    Dynamic partition overwrite replaces each batch that has rows and leaves
    every other batch as it was. A ``listed`` batch that has no rows now but a
    folder from an earlier run is overwritten with an empty batch, so stale
    rows do not survive; finding such folders takes one file-system glob.
    """
    spark = rows.sparkSession
    data_cols = [c for c in rows.columns if c not in ("subject", "ds")]
    listed = [(s, str(d)) for s, d in listed]
    # Only batches that existed before this write can hold stale rows.
    stale = existing_batches(spark, root) & set(listed) if listed else set()
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("subject", "ds")
        .format(fmt)
        .save(root)
    )
    if not stale:
        return
    wanted = spark.createDataFrame(sorted(stale), "subject string, ds string").select(
        "subject", F.col("ds").cast("date").alias("ds")
    )
    written = rows.select("subject", "ds").distinct()
    emptied = wanted.join(written, ["subject", "ds"], "left_anti").collect()
    nothing = spark.createDataFrame([], rows.select(*data_cols).schema)
    for row in emptied:
        nothing.write.mode("overwrite").format(fmt).save(f"{root}/subject={row['subject']}/ds={row['ds'].isoformat()}")


def land_works(
    batches: DataFrame,
    root: str,
    listed: Iterable[tuple[str, str | dt.date]] = (),
) -> None:
    """Write works (subject, ds and the 13 fields) as JSON partitioned by subject and ds.

    A rerun replaces only its batches, including listed batches that became empty.
    The rows are rebalanced on the batch columns before the write: adaptive
    execution coalesces small batches into few files and splits a hot batch
    over several tasks, with no sampling pass over the input (which range
    partitioning would need).
    """
    rows = batches.select("subject", "ds", *WORK_FIELDS).hint("rebalance", "subject", "ds")
    write_batches(rows, root, listed, "json")


def existing_batches(spark: SparkSession, root: str) -> set[tuple[str, str]]:
    """(subject, ds) of the batch folders present under ``root``, from one file-system glob."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/subject=*/ds=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    batches = set()
    for status in found:
        ds_dir = status.getPath()
        subject = ds_dir.getParent().getName().split("=", 1)[1]
        batches.add((subject, ds_dir.getName().split("=", 1)[1]))
    return batches


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """All landed works under ``root``: subject, ds and the 13 fields, with the declared schema."""
    df = spark.read.schema(LANDING).option("basePath", root).json(root)
    return df.select("subject", "ds", *WORK_FIELDS)


def read_batch(spark: SparkSession, root: str, subject: str, ds: str | dt.date) -> DataFrame:
    """Only the works of one subject and day; the partition filter prunes other folders."""
    landed = read_landing(spark, root)
    return landed.where((F.col("subject") == F.lit(subject)) & (F.col("ds") == F.lit(str(ds)).cast("date")))
