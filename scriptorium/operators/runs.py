"""The run log of the daily load and the hourly weekday task.

Batches that never completed, hours the scheduler skipped, weekday names of
logical dates, lineage labels of each run, and landed-batch counts over a
date grid that shows empty batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.dates import batch_labels, day_of_week
from scriptorium.functions.text import slug_text
from scriptorium.schemas import FIRST_DAY, LAST_DAY, SUBJECTS

DAILY = "articles_daily"
HOURLY = "weekday_hourly"


def batch_grid(
    spark: SparkSession,
    start: str | dt.date = FIRST_DAY,
    end: str | dt.date = LAST_DAY,
    subjects: Sequence[str] = SUBJECTS,
) -> DataFrame:
    """Every (subject slug, ds) of the inclusive day range; empty when start > end.

    The day spine is one exploded ``sequence``; subjects are exploded from a
    literal array beside it, so no cross join is planned.
    """
    a, b = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    days = F.when(a <= b, F.sequence(a, b, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))
    slugs = F.array(*[F.lit(slug_text(s)) for s in subjects])
    return (
        spark.range(1)
        .select(F.explode(days).alias("ds"))
        .select(F.explode(slugs).alias("subject"), "ds")
    )


def failed_batches(
    log: DataFrame,
    subjects: Sequence[str] = SUBJECTS,
    start: str | dt.date = FIRST_DAY,
    end: str | dt.date = LAST_DAY,
) -> DataFrame:
    """Daily batches with no successful ``load_articles`` run, with the last task and state seen.

    A run belongs to a batch when its subject matches and its logical date, read as
    year-month-day with or without zero padding, is that day. Text that is no such
    date belongs to no batch.
    """
    spark = log.sparkSession
    daily = log.where((F.col("flow") == DAILY) & F.col("subject").isNotNull())
    done = (F.col("task") == "load_articles") & (F.col("state") == "success")
    per_batch = daily.groupBy("subject", F.try_to_date("logical_date", "yyyy-M-d").alias("ds")).agg(
        F.max(done.cast("int")).alias("_done"),
        F.max_by(F.struct("task", "state"), F.struct("started_at", "run_id")).alias("_last"),
    )
    joined = batch_grid(spark, start, end, subjects).join(per_batch, ["subject", "ds"], "left")
    return joined.where(F.coalesce(F.col("_done"), F.lit(0)) == 0).select(
        "subject",
        "ds",
        F.col("_last.task").alias("last_task"),
        F.col("_last.state").alias("last_state"),
    )


def _hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def _utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def missing_hourly_ticks(log: DataFrame) -> DataFrame:
    """UTC hours between the first and last hourly run with no hourly run started in them."""
    hourly = log.where(F.col("flow") == HOURLY).select(_hour_start(F.col("started_at")).alias("slot"))
    covered = hourly.distinct()
    bounds = hourly.agg(F.min("slot").alias("lo"), F.max("slot").alias("hi"))
    slots = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("slot")
    )
    missing = slots.join(covered, "slot", "left_anti")
    return missing.select("slot", F.date_format(_utc_day(F.col("slot")), "EEEE").alias("weekday"))


def weekday_of_runs(log: DataFrame, flow: str | None = HOURLY) -> DataFrame:
    """run_id, logical_date and the English weekday name of each run's logical date."""
    rows = log if flow is None else log.where(F.col("flow") == flow)
    return rows.select("run_id", "logical_date", day_of_week("logical_date").alias("weekday"))


def run_labels(log: DataFrame) -> DataFrame:
    """Lineage labels of each daily run with a subject: ds, ts_nodash, landing_key, staging_table."""
    daily = log.where((F.col("flow") == DAILY) & F.col("subject").isNotNull())
    ds = F.try_to_date(F.col("logical_date"), "yyyy-M-d")
    labelled = daily.select("run_id", "subject", ds.alias("ds"))
    labels = batch_labels(F.col("ds"), F.col("subject"))
    return labelled.select("run_id", "subject", "ds", *[v.alias(k) for k, v in labels.items()])


__all__ = [
    "batch_grid",
    "failed_batches",
    "missing_hourly_ticks",
    "run_labels",
    "stale_batches",
    "weekday_of_runs",
]


# Check SQL (DuckDB) for the run-log reports.

_GRID_SQL = """SELECT s.subject, CAST(d AS DATE) AS ds
FROM (VALUES ('economics'), ('information_technology'), ('philosophy')) s(subject),
     range(TIMESTAMP '2021-11-17', TIMESTAMP '2022-02-09', INTERVAL 1 DAY) t(d)"""

FAILED_BATCHES_SQL = f"""WITH grid AS ({_GRID_SQL}),
runs AS (
  SELECT *, CAST(try_strptime(logical_date, '%Y-%m-%d') AS DATE) AS ds
  FROM task_runs WHERE flow = 'articles_daily' AND subject IS NOT NULL
),
done AS (SELECT DISTINCT subject, ds FROM runs WHERE task = 'load_articles' AND state = 'success'),
last AS (
  SELECT subject, ds, task, state FROM (
    SELECT *, row_number() OVER (PARTITION BY subject, ds ORDER BY started_at DESC, run_id DESC) AS rn
    FROM runs) WHERE rn = 1
)
SELECT g.subject, g.ds, l.task AS last_task, l.state AS last_state
FROM grid g LEFT JOIN last l ON l.subject = g.subject AND l.ds = g.ds
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.subject = g.subject AND d.ds = g.ds)"""

MISSING_HOURS_SQL = """WITH h AS (
  SELECT DISTINCT CAST(floor(epoch(started_at) / 3600) AS BIGINT) AS hour FROM task_runs WHERE flow = 'weekday_hourly'
), slots AS (
  SELECT unnest(range(min(hour), max(hour) + 1)) AS hour FROM h
)
SELECT to_timestamp(s.hour * 3600) AS slot,
       dayname(DATE '1970-01-01' + CAST(s.hour // 24 AS INTEGER)) AS weekday
FROM slots s WHERE s.hour NOT IN (SELECT hour FROM h)"""

RUN_WEEKDAYS_SQL = "SELECT run_id, logical_date, dayname(strptime(logical_date, '%Y-%m-%d')) AS weekday FROM task_runs"

HOURLY_WEEKDAYS_SQL = RUN_WEEKDAYS_SQL + " WHERE flow = 'weekday_hourly'"

RUN_LABELS_SQL = """WITH r AS (
  SELECT run_id, subject, CAST(try_strptime(logical_date, '%Y-%m-%d') AS DATE) AS ds
  FROM task_runs WHERE flow = 'articles_daily' AND subject IS NOT NULL
)
SELECT run_id, subject, ds,
       strftime(ds, '%Y%m%d') || 'T000000' AS ts_nodash,
       subject || '/articles-' || strftime(ds, '%Y-%m-%d') || '.json' AS landing_key,
       'author_' || strftime(ds, '%Y%m%d') || 'T000000_' || subject AS staging_table
FROM r"""


def stale_batches(files: DataFrame, log: DataFrame) -> DataFrame:
    """Batches with a file that landed after the batch's last successful article load.

    A daily run reads only what had landed when it ran, so files arriving
    later (or batches never loaded) need a rerun. Run-log days are read as
    year-month-day with or without zero padding.
    """
    loads = log.where(
        (F.col("flow") == DAILY)
        & (F.col("task") == "load_articles")
        & (F.col("state") == "success")
        & F.col("subject").isNotNull()
    ).select(
        "subject",
        F.try_to_date(F.col("logical_date"), "yyyy-M-d").alias("ds"),
        F.coalesce(F.col("ended_at"), F.col("started_at")).alias("loaded_at"),
    )
    last = loads.groupBy("subject", "ds").agg(F.max("loaded_at").alias("last_loaded_at"))
    arrivals = files.select("subject", "ds", "landed_at").join(last, ["subject", "ds"], "left")
    late = F.col("last_loaded_at").isNull() | (F.col("landed_at") > F.col("last_loaded_at"))
    return (
        arrivals.groupBy("subject", "ds")
        .agg(
            F.max("last_loaded_at").alias("last_loaded_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.count(F.when(late, F.lit(1))).alias("n_files_after_load"),
        )
        .where(F.col("n_files_after_load") > 0)
    )


STALE_BATCHES_SQL = """WITH loads AS (
  SELECT subject, CAST(try_strptime(logical_date, '%Y-%m-%d') AS DATE) AS ds,
         max(coalesce(ended_at, started_at)) AS last_loaded_at
  FROM task_runs
  WHERE flow = 'articles_daily' AND task = 'load_articles' AND state = 'success' AND subject IS NOT NULL
  GROUP BY 1, 2
)
SELECT f.subject, f.ds, max(l.last_loaded_at) AS last_loaded_at, max(f.landed_at) AS last_landed_at,
       count(*) FILTER (WHERE l.last_loaded_at IS NULL OR f.landed_at > l.last_loaded_at) AS n_files_after_load
FROM landed_files f LEFT JOIN loads l ON l.subject = f.subject AND l.ds = f.ds
GROUP BY f.subject, f.ds
HAVING count(*) FILTER (WHERE l.last_loaded_at IS NULL OR f.landed_at > l.last_loaded_at) > 0"""
