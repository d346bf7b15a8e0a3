"""Landing monitor: per-batch file, record and lateness counts, kept up to date as files arrive.

The stream is the landed-files table (one row per arrived file). The state is
one row per (subject, ds); with no watermark a file that arrives days late
still updates its batch. The checkpoint records which source files were
processed, so a restart neither loses nor double-counts files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.sources.landed import OK, parse_bodies

LATE_AFTER_DAYS = 2
"""A file is late when it lands after midnight UTC this many days after its batch day."""

LANDED_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def _deadline(ds_col: str) -> F.Column:
    """``ds + LATE_AFTER_DAYS`` days at 00:00 UTC as a timestamp, independent of the session zone."""
    days = F.datediff(F.col(ds_col), F.lit("1970-01-01").cast("date")) + F.lit(LATE_AFTER_DAYS)
    return F.timestamp_seconds(days.cast("long") * 86400)


def batch_status(files: DataFrame) -> DataFrame:
    """Aggregate landed files per (subject, ds); works on a static or a streaming frame."""
    parsed = parse_bodies(files)
    ok = F.col("status") == OK
    return parsed.groupBy("subject", "ds").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum((~ok).cast("long")).alias("n_bad_files"),
        F.sum(F.when(ok, F.col("n_records")).otherwise(F.lit(0))).cast("long").alias("n_records"),
        F.max("landed_at").alias("last_landed_at"),
        F.sum((F.col("landed_at") > _deadline("ds")).cast("long")).alias("n_late_files"),
    )


def read_landed_stream(
    spark: SparkSession,
    source_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The landed-files table under ``source_dir`` as a stream of file rows.

    ``max_files_per_trigger`` bounds each micro-batch, so a large backlog is
    worked off in several bounded micro-batches rather than one.
    """
    reader = spark.readStream.schema(LANDED_FILE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def monitor_landing(
    spark: SparkSession,
    source_dir: str,
    output: str,
    checkpoint: str,
    glob: str | None = None,
) -> DataFrame:
    """Run the monitor over every file available now; return the current per-batch status.

    Each micro-batch writes the complete state (one row per batch) over the
    output table, so the table always holds the latest counts.
    """

    def publish(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(output)

    query = (
        batch_status(read_landed_stream(spark, source_dir, glob))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output)
