"""End-to-end loads over a warehouse: one day, a range of days, or a restart.

Every entry point runs in one session with subject and day as columns:
extract the batches, land them as JSON, stage each batch's authors into its
run's staging table, then append the new authors and articles. One writer
appends, batches in (day, subject) order.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.functions.text import slug_text
from scriptorium.operators.articles import project_articles
from scriptorium.operators.authors import staged_authors
from scriptorium.operators.keys import max_key
from scriptorium.operators.runs import batch_grid, failed_batches
from scriptorium.plans import journal as journals
from scriptorium.plans.extract import extract_works
from scriptorium.plans.load import (
    load_additions,
    require_doi,
    split_additions,
    subject_rank,
)
from scriptorium.schemas import AUTHOR_COLUMNS, LOAD_OUTPUT, SUBJECTS
from scriptorium.sources.landing import land_works, read_landing, write_batches
from scriptorium.session import materialize
from scriptorium.sources.warehouse import Warehouse, staging_name

ORDER = ("ds", "_subject_rank")

STAGED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in AUTHOR_COLUMNS]
    + [T.StructField("subject", T.StringType()), T.StructField("ds", T.DateType())]
)


def _days(start: str | dt.date, end: str | dt.date) -> list[str]:
    a, b = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def stage_batches(
    batches: DataFrame,
    warehouse: Warehouse,
    listed: Sequence[tuple[str, str]],
) -> DataFrame:
    """Stage the authors of each listed batch and replace its run's staging rows.

    All batches are written in one job to a staging table partitioned by
    subject and ds (only the listed batches are replaced). Each run also gets
    its ``author_<ts>_<subject>`` table, a catalog entry over its batch folder. The staged rows are read back from
    that write, which doubles as the cut in lineage the load needs.
    """
    spark = batches.sparkSession
    path = f"{warehouse.root}/staging/authors_by_batch"
    staged = staged_authors(batches, by=("subject", "ds")).hint("rebalance", "subject", "ds")
    write_batches(staged, path, listed, "parquet")
    warehouse.register_stagings({staging_name(f"{day}T00:00:00", subject): f"{path}/subject={subject}/ds={day}" for subject, day in listed})
    wanted = spark.createDataFrame(list(listed), "subject string, ds string").select(
        "subject", F.col("ds").cast("date").alias("ds")
    )
    days = sorted({d for _, d in listed})
    staged = spark.read.schema(STAGED_SCHEMA).option("basePath", path).parquet(path)
    staged = staged.where(F.col("ds").isin([F.lit(d).cast("date") for d in days]))
    # The listed batches are a driver-side list: small by construction.
    return staged.join(F.broadcast(wanted), ["subject", "ds"], "left_semi").select("subject", "ds", *AUTHOR_COLUMNS)


def load_batches(
    batches: DataFrame,
    warehouse: Warehouse,
    landing_root: str,
    listed: Sequence[tuple[str, str]],
    subjects: Sequence[str] = SUBJECTS,
    strict: bool = False,
    journal: str | None = None,
) -> DataFrame:
    """Land, stage and load the given batches in (ds, subject) order; return the added rows."""
    warehouse.create()
    wanted = warehouse.spark.createDataFrame(list(listed), "subject string, ds string")
    # The listed batches are a driver-side list of (subject, day) pairs: small by construction.
    wanted = F.broadcast(wanted.select("subject", F.col("ds").cast("date").alias("ds")))
    land_works(batches.join(wanted, ["subject", "ds"], "left_semi"), landing_root, listed)
    days = sorted({d for _, d in listed})
    landed = read_landing(warehouse.spark, landing_root).where(
        F.col("ds").isin([F.lit(d).cast("date") for d in days]) if days else F.lit(False)
    )
    landed = landed.join(wanted, ["subject", "ds"], "left_semi")
    return load_records(landed, warehouse, listed, subjects, strict, journal)


def load_records(
    records: DataFrame,
    warehouse: Warehouse,
    listed: Sequence[tuple[str, str]],
    subjects: Sequence[str] = SUBJECTS,
    strict: bool = False,
    journal: str | None = None,
) -> DataFrame:
    """Stage and load landed work records (with subject and ds) in (ds, subject) order.

    Raises before writing when a record has no DOI. Returns the added rows.

    With ``journal`` (a new folder in shared storage for each load) the added rows
    are written there before either table is touched. Running the same load again
    with the same journal, after a failure at any point, reuses those rows. Any
    other load of the warehouse first finishes what a failed one has left.
    """
    journals.finish(warehouse)
    batches = ",".join(f"{s}/{d}" for s, d in listed)
    if journal and journals.written(warehouse, journal, batches):
        return warehouse.spark.read.parquet(journal)
    # Authors and candidate articles come from one parse of the landed JSON: the
    # author column and the six article columns are checkpointed for both loads.
    records = materialize(project_articles(records, keep=("subject", "ds", "author")))
    records = records.withColumn("_subject_rank", subject_rank(subjects))
    candidates = records.drop("author")
    require_doi(candidates)
    staged = stage_batches(records, warehouse, listed).withColumn("_subject_rank", subject_rank(subjects))
    added = load_additions(
        staged,
        candidates,
        warehouse.table("author"),
        warehouse.table("articles"),
        order=ORDER,
        strict=strict,
    )
    if journal:
        journals.record(warehouse, journal, batches, added)
        journals.finish(warehouse)
        return warehouse.spark.read.parquet(journal)
    authors, articles = split_additions(added)
    warehouse.append("author", authors)
    warehouse.append("articles", articles)
    return added


def daily_load(
    works: DataFrame,
    warehouse: Warehouse,
    landing_root: str,
    day: str | dt.date,
    subjects: Sequence[str] = SUBJECTS,
    strict: bool = False,
    journal: str | None = None,
) -> DataFrame:
    """Run one logical day for all subjects; return one row per added author or article.

    ``journal`` makes the run resumable after a failure (see :func:`load_records`).
    """
    batches = extract_works(works, subjects, day, day)
    listed = [(slug_text(s), str(day)) for s in subjects]
    added = load_batches(batches, warehouse, landing_root, listed, subjects, strict, journal=journal)
    return added.drop("ds")


def backfill(
    works: DataFrame,
    warehouse: Warehouse,
    landing_root: str,
    start: str | dt.date,
    end: str | dt.date,
    subjects: Sequence[str] = SUBJECTS,
    strict: bool = False,
    journal: str | None = None,
) -> DataFrame:
    """Load every day of [start, end] in one job, adding what daily loads in order would add.

    ``journal`` makes the run resumable after a failure (see :func:`load_records`).
    """
    days = _days(start, end)
    batches = extract_works(works, subjects, start, end)
    listed = [(slug_text(s), d) for d in days for s in subjects]
    return load_batches(batches, warehouse, landing_root, listed, subjects, strict, journal=journal)


def load_audit(
    works: DataFrame,
    warehouse: Warehouse,
    landing_root: str,
    start: str | dt.date,
    end: str | dt.date,
    subjects: Sequence[str] = SUBJECTS,
) -> DataFrame:
    """Load every day of [start, end] and count what each run saw, staged and added.

    One row per subject and day, zeros included: ds, subject, n_candidates,
    n_staged, n_authors_added, n_articles_added. The additions come from the load
    report, which stays under the warehouse's ``reports/``. Raises when they differ
    from the rows that the tables gained.
    """
    spark = works.sparkSession
    warehouse.create()
    journals.finish(warehouse)  # rows of interrupted loads belong to those loads
    before = {t: warehouse.table(t).count() for t in ("author", "articles")}
    report = backfill(works, warehouse, landing_root, start, end, subjects, journal=f"{warehouse.root}/reports/{uuid.uuid4().hex}")
    reported = {r["table_name"]: r["count"] for r in report.groupBy("table_name").count().collect()}
    for table, n in before.items():
        gained = warehouse.table(table).count() - n
        if gained != reported.get(table, 0):
            raise RuntimeError(f"{table} gained {gained} rows, but the load reports {reported.get(table, 0)}")
    seen = {
        "n_candidates": read_landing(spark, landing_root).select("subject", "ds"),
        "n_staged": spark.read.schema(STAGED_SCHEMA).parquet(f"{warehouse.root}/staging/authors_by_batch").select("subject", "ds"),
        "n_authors_added": report.where("table_name = 'author'").select("subject", "ds"),
        "n_articles_added": report.where("table_name = 'articles'").select("subject", "ds"),
    }
    counted = batch_grid(spark, start, end, subjects).select("ds", "subject")
    for name, rows in seen.items():
        counts = rows.groupBy("subject", "ds").agg(F.count("*").alias(name))
        counted = counted.join(counts, ["ds", "subject"], "left")
    return counted.na.fill(0, list(seen))


def resume_daily_load(
    works: DataFrame,
    warehouse: Warehouse,
    landing_root: str,
    run_log: str,
    subjects: Sequence[str] = SUBJECTS,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
) -> DataFrame:
    """Load, in strict mode, only the batches the run log shows as incomplete.

    The run log (a Parquet table at ``run_log``) gets one successful
    ``load_articles`` row per loaded batch, so a second run finds nothing to do.
    """
    spark = works.sparkSession
    log = spark.read.parquet(run_log)
    kwargs = {k: v for k, v in (("start", start), ("end", end)) if v is not None}
    todo = [(r["subject"], r["ds"].isoformat()) for r in failed_batches(log, subjects, **kwargs).select("subject", "ds").collect()]
    todo.sort(key=lambda b: (b[1], [slug_text(s) for s in subjects].index(b[0])))
    if not todo:
        return spark.createDataFrame([], LOAD_OUTPUT)
    days = sorted({d for _, d in todo})
    batches = extract_works(works, subjects, days[0], days[-1])
    added = load_batches(batches, warehouse, landing_root, todo, subjects, strict=True)
    record_success(spark, log, run_log, todo)
    return added


def record_success(spark: SparkSession, log: DataFrame, run_log: str, batches: Sequence[tuple[str, str]]) -> None:
    """Append one successful ``load_articles`` run per batch to the run log."""
    first_id = max_key(log, "run_id")
    now = dt.datetime.now(dt.timezone.utc)
    rows = [
        (first_id + i + 1, "articles_daily", "load_articles", s, d, now, now, "success", 1, None)
        for i, (s, d) in enumerate(batches)
    ]
    schema = log.schema
    spark.createDataFrame(rows, schema).write.mode("append").parquet(run_log)


def strict_rerun_check(
    works: DataFrame,
    warehouse: Warehouse,
    landing_root: str,
    day: str | dt.date,
    subjects: Sequence[str] = SUBJECTS,
) -> DataFrame:
    """Run a strict daily load twice; count what each run added per table."""
    spark = works.sparkSession
    counts = []
    for _ in range(2):
        added = daily_load(works, warehouse, landing_root, day, subjects, strict=True)
        counts.append({r["table_name"]: r["n"] for r in added.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()})
    rows = [(t, counts[0].get(t, 0), counts[1].get(t, 0)) for t in ("author", "articles")]
    return spark.createDataFrame(rows, "table_name string, added_first bigint, added_second bigint")


__all__ = [
    "backfill",
    "daily_load",
    "load_audit",
    "load_batches",
    "load_records",
    "record_success",
    "resume_daily_load",
    "stage_batches",
    "strict_rerun_check",
]
