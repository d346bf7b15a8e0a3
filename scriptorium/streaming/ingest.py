"""Streaming ingestion of landed files into the warehouse, in strict mode.

Files arrive as rows of the landed-files table. Each micro-batch is loaded in
one pass, files ordered by (landed_at, path): authors and articles are added
once per key with NULLs comparing equal, so a retried micro-batch finds its
rows already present and adds nothing twice. Files that are not ok, and
records without a DOI, are written to quarantine tables instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.operators.articles import project_articles
from scriptorium.operators.authors import staged_authors
from scriptorium.operators.joins import maybe_broadcast
from scriptorium.plans import journal as journals
from scriptorium.plans.load import load_additions
from scriptorium.schemas import LOAD_OUTPUT, WORK_FIELDS
from scriptorium.session import materialize, path_exists
from scriptorium.sources.landed import OK, explode_records, parse_bodies
from scriptorium.sources.warehouse import Warehouse
from scriptorium.streaming.monitor import read_landed_stream

FILE_ORDER = ("landed_at", "path")
BATCH = ("path", "landed_at", "subject", "ds")


def load_micro_batch(files: DataFrame, warehouse: Warehouse, quarantine: str, report: str, batch_id: int) -> None:
    """Load one micro-batch of landed files; quarantine what cannot be loaded.

    The micro-batch's report (its added rows, with keys) is written before any
    table is touched and is the record of what the micro-batch loads. A retry
    of the same micro-batch reuses that report, and so does any other load that
    comes first, so a failure at any point ends in the same tables and report.
    """
    spark = files.sparkSession
    target, name = f"{report}/batch_id={batch_id}", f"micro-batch {batch_id}"
    journals.finish(warehouse)
    if not journals.written(warehouse, target, name):
        # One parse gives each file's status and typed records (not its body);
        # the bodies of bad files come from a join.
        parsed = materialize(parse_bodies(files).select(*BATCH, "status", "records"))
        bad, _ = maybe_broadcast(parsed.where(F.col("status") != OK).select("path", F.col("status").alias("reason")))
        files.select(*BATCH, "body").join(bad, "path").write.mode("overwrite").parquet(
            f"{quarantine}/files/batch_id={batch_id}"
        )
        records = explode_records(parsed, BATCH).select(*BATCH, *[F.col("r").getField(f).alias(f) for f in WORK_FIELDS])
        records.where(F.col("doi").isNull()).select(*BATCH).withColumn("reason", F.lit("missing_doi")).write.mode(
            "overwrite"
        ).parquet(f"{quarantine}/records/batch_id={batch_id}")
        usable = records.where(F.col("doi").isNotNull())
        staged = staged_authors(usable, by=BATCH)
        candidates = project_articles(usable, keep=BATCH)
        added = load_additions(
            staged,
            candidates,
            warehouse.table("author"),
            warehouse.table("articles"),
            order=FILE_ORDER,
            strict=True,
        )
        journals.record(warehouse, target, name, added)
        journals.finish(warehouse)


def ingest_landed(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    checkpoint: str,
    output: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load every landed file available now; return all rows the stream has added so far.

    Progress lives in ``checkpoint``: a restart reads only files not yet processed.
    """
    warehouse.create()
    quarantine, report = f"{output}/quarantine", f"{output}/added"

    def handle(files: DataFrame, batch_id: int) -> None:
        load_micro_batch(files, warehouse, quarantine, report, batch_id)

    query = (
        read_landed_stream(spark, source_dir, glob, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    columns = [f.name for f in LOAD_OUTPUT.fields]
    if not path_exists(spark, report):  # no file has landed yet
        return spark.createDataFrame([], LOAD_OUTPUT)
    return spark.read.parquet(report).select(*columns)
