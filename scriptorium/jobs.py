"""Ready-made jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds the source works, landed files, run log and warehouse tables
as ``<name>.parquet``. Jobs that write (landing, staging, quarantine, stream
state) write into a new folder under the session's shared checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.dates import iso_date, staging_table_name
from scriptorium.functions.text import first_field, join_text, slug
from scriptorium.operators import audits, batches, checks, citations, people, reports, runs, titles
from scriptorium.operators.articles import dimension_keys, new_articles, project_articles, split_issn
from scriptorium.operators.authors import (
    dedupe_authors,
    explode_authors,
    flatten_authors,
    missing_names,
    require_values,
)
from scriptorium.operators.drift import schema_drift
from scriptorium.operators.joins import maybe_broadcast
from scriptorium.operators.keys import assign_keys, max_key, ordering
from scriptorium.operators.works import filter_created, filter_type, search_subject, select_fields
from scriptorium.plans import clean
from scriptorium.plans.extract import extract_works as extract
from scriptorium.schemas import AUTHOR_COLUMNS, FIRST_DAY, LAST_DAY, SUBJECTS
from scriptorium.session import run_dir
from scriptorium.sources.landed import landed_records, parse_bodies
from scriptorium.sources.landing import land_works, read_landing
from scriptorium.sources.warehouse import Warehouse, staging_name
from scriptorium.tables import read_table, table_pattern

STAGED_ORDER = ("given_name", "family_name", "orc_id", "organization", "run_ts", "subject")
"""Declared order of staged authors, used for previews and ordered keys."""


def _works(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "works")


# Work selection -----------------------------------------------------------


def field_select(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 selected work fields of every source record."""
    return select_fields(_works(spark, folder))


def type_filter(spark: SparkSession, folder: str, work_type: str = "journal-article") -> DataFrame:
    """Works of one exact type."""
    return select_fields(filter_type(_works(spark, folder), work_type))


def created_range_filter(spark: SparkSession, folder: str, start: str = FIRST_DAY, end: str = FIRST_DAY) -> DataFrame:
    """Works created within an inclusive day range."""
    return select_fields(filter_created(_works(spark, folder), start, end))


def subject_search(spark: SparkSession, folder: str, keyword: str = "Economics", match: str = "any") -> DataFrame:
    """Works whose journal title holds the keyword's tokens."""
    return select_fields(search_subject(_works(spark, folder), keyword, match))


def subject_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Works whose journal title matches several subjects."""
    return audits.subject_overlap(_works(spark, folder))


def doi_case_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """DOIs written in more than one letter case."""
    return audits.doi_case_conflicts(_works(spark, folder))


def extract_works(spark: SparkSession, folder: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Select journal articles per subject and day, land them as JSON batches, read them back."""
    batches_df = extract(_works(spark, folder), SUBJECTS, start, end)
    root = run_dir(spark, "landing")
    listed = [(r["subject"], r["ds"]) for r in runs.batch_grid(spark, start, end).collect()]
    land_works(batches_df, root, listed)
    return read_landing(spark, root)


def landing_sink(spark: SparkSession, folder: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Land the extracted batches of a day range and read the whole landing folder back."""
    return extract_works(spark, folder, start, end)


# Column functions ----------------------------------------------------------


def join_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each work's titles joined by a bare comma."""
    return _works(spark, folder).select("doi", join_text("title").alias("title_text"))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Created, deposited and indexed days of each work."""
    w = _works(spark, folder)
    return w.select(
        "doi",
        *[iso_date(F.col(c).getField("date_time")).alias(f"date_{c}") for c in ("created", "deposited", "indexed")],
    )


def subject_slug(spark: SparkSession, folder: str) -> DataFrame:
    """Slug of each journal name."""
    return read_table(spark, folder, "journal").select("journal_id", slug("journal_name").alias("slug"))


def issn_split(spark: SparkSession, folder: str) -> DataFrame:
    """Print and electronic ISSN of each work."""
    return split_issn(_works(spark, folder))


# Authors -------------------------------------------------------------------


def author_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per author element of each work."""
    return explode_authors(_works(spark, folder))


def author_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Exploded authors turned into trimmed name, organization and ORCID columns."""
    return flatten_authors(explode_authors(_works(spark, folder)))


def trim_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Author fields with outer spaces stripped."""
    return author_flatten(spark, folder)


def first_affiliation(spark: SparkSession, folder: str) -> DataFrame:
    """The first affiliation name of each author, untrimmed."""
    exploded = explode_authors(_works(spark, folder))
    return exploded.select("doi", "author_pos", first_field("affiliation", "name").alias("first_affiliation"))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened authors missing a required name."""
    return missing_names(author_flatten(spark, folder))


def drop_null_names(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened authors with both names present."""
    return require_values(author_flatten(spark, folder))


def author_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct named authors over all works, with the smallest organization."""
    flat = require_values(flatten_authors(explode_authors(_works(spark, folder), keep=()), keep=()))
    return dedupe_authors(flat)


def preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` staged authors in the declared order (a top-k, not a full sort)."""
    staged = read_table(spark, folder, "author_staging")
    return staged.orderBy(*ordering(STAGED_ORDER)).limit(n).select(*AUTHOR_COLUMNS)


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense new author keys above the existing maximum, in the declared staged order."""
    staged = read_table(spark, folder, "author_staging")
    start = max_key(read_table(spark, folder, "author"), "author_id")
    keyed = assign_keys(staged, "author_id", ordering(STAGED_ORDER), start=start)
    return keyed.select("author_id", "run_ts", "subject", *AUTHOR_COLUMNS)


def author_dimension_compact(spark: SparkSession, folder: str) -> DataFrame:
    """One author row per key, keeping the first stored key and its organization."""
    return audits.compact_authors(read_table(spark, folder, "author"))


def null_orcid_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Authors without ORCID held several times by the dimension."""
    return audits.null_orcid_repeats(read_table(spark, folder, "author"))


def author_org_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Staged organizations that differ from the stored one."""
    return audits.organization_drift(read_table(spark, folder, "author_staging"), read_table(spark, folder, "author"))


# Articles ------------------------------------------------------------------


def article_project(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate article row of each work."""
    return project_articles(_works(spark, folder))


def article_anti_join(spark: SparkSession, folder: str, null_safe: bool = False) -> DataFrame:
    """Candidate articles not yet in the fact table."""
    return new_articles(article_project(spark, folder), read_table(spark, folder, "articles"), null_safe)


def article_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Publisher and journal keys of each work."""
    return dimension_keys(
        _works(spark, folder), read_table(spark, folder, "publisher"), read_table(spark, folder, "journal")
    )


def title_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """DOIs held under more than one title."""
    return audits.title_revisions(read_table(spark, folder, "articles"))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (title, doi, uri) keys of the fact table."""
    return checks.unique_violations(read_table(spark, folder, "articles"), ("title", "doi", "uri"))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose publisher or journal key has no parent."""
    return checks.foreign_key_orphans(
        read_table(spark, folder, "articles"),
        read_table(spark, folder, "publisher"),
        read_table(spark, folder, "journal"),
    )


def fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append six fact columns of every article by name to an empty fact table; read it back."""
    warehouse = Warehouse(spark, run_dir(spark, "warehouse"), database=f"fact_{_suffix()}")
    warehouse.create()
    rows = read_table(spark, folder, "articles").select(
        "title", "doi", "uri", "date_created", "date_deposited", "date_indexed"
    )
    keyed = assign_keys(rows, "article_id", start=max_key(warehouse.table("articles"), "article_id"))
    warehouse.append("articles", keyed)
    return warehouse.table("articles")


# Reports -------------------------------------------------------------------


def article_author_links(spark: SparkSession, folder: str) -> DataFrame:
    """The authors of every stored article, with their places and author keys."""
    return reports.article_author_links(
        read_table(spark, folder, "articles"), _works(spark, folder), read_table(spark, folder, "author")
    )


def publication_report(spark: SparkSession, folder: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Articles and authors per subject, publisher and month, with totals."""
    return reports.publication_report(extract(_works(spark, folder), SUBJECTS, start, end))


def clean_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Merge spelling variants and repeated articles into a cleaned copy of the warehouse; return its articles."""
    tables = [read_table(spark, folder, name) for name in ("articles", "publisher", "journal", "author")]
    return clean.clean_warehouse(*tables, run_dir(spark, "clean"))


def citation_rank(spark: SparkSession, folder: str) -> DataFrame:
    """How often each work is cited, and its rank in the network of citations."""
    return citations.citation_rank(_works(spark, folder))


def author_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Which author entries of all works are the same person."""
    return people.author_identities(_works(spark, folder))


def affiliation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Where each author with an ORCID worked, and when."""
    return people.affiliation_history(read_table(spark, folder, "author_staging"))


def similar_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Works under different DOIs with nearly equal titles and a common author."""
    return titles.similar_titles(_works(spark, folder))


def ranked_subject_search(spark: SparkSession, folder: str) -> DataFrame:
    """Works that mention a subject in title or journal, the most relevant first."""
    return titles.ranked_subject_search(_works(spark, folder))


# Run log -------------------------------------------------------------------


def day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday name of every run's logical date; bad dates fail the job."""
    return runs.weekday_of_runs(read_table(spark, folder, "task_runs"), flow=None)


def weekday_of_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday name of each hourly run's logical date."""
    return runs.weekday_of_runs(read_table(spark, folder, "task_runs"))


def batch_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage labels of each daily run."""
    return runs.run_labels(read_table(spark, folder, "task_runs"))


def failed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Daily batches that never completed."""
    return runs.failed_batches(read_table(spark, folder, "task_runs"))


def missing_hourly_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Hours without a run of the hourly task."""
    return runs.missing_hourly_ticks(read_table(spark, folder, "task_runs"))


# Landed files --------------------------------------------------------------


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def _earliest_batch(files: DataFrame) -> tuple[str, str]:
    """(subject, ds) of the first landed batch in (ds, subject) order."""
    row = files.agg(F.min(F.struct("ds", "subject")).alias("b")).first()["b"]
    return row["subject"], row["ds"].isoformat()


def validate_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Status and counts of every landed file; ok records and quarantined items are written out.

    Nothing but the outputs is written: the small per-file report first, then
    the records of ok files (a second parse) as one table partitioned by
    reason ('ok', or 'missing_doi' for quarantined records), then the bodies
    of files that are not ok, found by joining the report back to the files.
    """
    files = _landed(spark, folder)
    root = run_dir(spark, "validated")
    parse_bodies(files).select("path", "subject", "ds", "status", "n_records", "n_missing_doi").write.parquet(
        f"{root}/report"
    )
    report = spark.read.parquet(f"{root}/report")
    records = landed_records(files)
    reason = F.when(F.col("doi").isNull(), F.lit("missing_doi")).otherwise(F.lit("ok"))
    records.withColumn("reason", reason).write.partitionBy("reason").parquet(f"{root}/records")
    bad, _ = maybe_broadcast(report.where(F.col("status") != "ok").select("path", F.col("status").alias("reason")))
    files.select("path", "subject", "ds", "body").join(bad, "path").write.parquet(f"{root}/quarantine_files")
    return report


def batch_row_counts(spark: SparkSession, folder: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Files and records of every batch of the grid, zeros included."""
    return batches.batch_row_counts(_landed(spark, folder), start, end)


def late_landed_works(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records created on another day than their batch."""
    return batches.late_landed_works(_landed(spark, folder))


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct authors per landed batch."""
    return batches.approx_distinct_authors(_landed(spark, folder))


def landed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and types that landed records carry, and since when."""
    return schema_drift(_landed(spark, folder))


def stage_authors(spark: SparkSession, folder: str, subject: str | None = None, ds: str | None = None) -> DataFrame:
    """Stage the authors of one landed batch (by default the first) and replace its staging table."""
    files = _landed(spark, folder)
    if subject is None or ds is None:
        subject, ds = _earliest_batch(files)
    staged = batches.stage_landed_batch(files, subject, ds)
    warehouse = Warehouse(spark, run_dir(spark, "staging"), database=f"stage_{_suffix()}")
    warehouse.create_database()
    name = warehouse.write_staging(staged, staging_name(f"{ds}T00:00:00", subject))
    return warehouse.read_staging(name)


def first_staged_run(staging: DataFrame) -> DataFrame:
    """One row: run_ts and subject of the first staged run, and its staging table name."""
    first = staging.agg(F.min(F.struct("run_ts", "subject")).alias("b")).select("b.run_ts", "b.subject")
    return first.withColumn("staging_table", staging_table_name("run_ts", "subject"))


def staging_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the staging table of the first staged run with its authors; read it back."""
    staging = read_table(spark, folder, "author_staging")
    first = first_staged_run(staging)
    name = first.first()["staging_table"]
    rows = staging.join(F.broadcast(first.drop("staging_table")), ["run_ts", "subject"], "left_semi")
    warehouse = Warehouse(spark, run_dir(spark, "staging"), database=f"stage_{_suffix()}")
    warehouse.create_database()
    warehouse.write_staging(rows, name)
    return warehouse.read_staging(name)


def json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every ok landed file with path, subject and ds."""
    return landed_records(_landed(spark, folder))


def _suffix() -> str:
    import uuid

    return uuid.uuid4().hex[:10]


def landing_monitor_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch landing status kept by a stream over the landed-files table."""
    from scriptorium.streaming.monitor import monitor_landing

    base = run_dir(spark, "monitor")
    return monitor_landing(spark, table_pattern(folder, "landed_files"), f"{base}/status", f"{base}/checkpoint")


# Check SQL (DuckDB) for jobs defined here.

STAGED_PREVIEW_SQL = """SELECT given_name, family_name, organization, orc_id FROM author_staging
ORDER BY given_name NULLS FIRST, family_name NULLS FIRST, orc_id NULLS FIRST, organization NULLS FIRST,
         run_ts NULLS FIRST, subject NULLS FIRST
LIMIT 20"""

JOURNAL_SLUGS_SQL = "SELECT journal_id, replace(lower(journal_name), ' ', '_') AS slug FROM journal"

FIRST_RUN_STAGED_AUTHORS_SQL = """SELECT given_name, family_name, organization, orc_id FROM author_staging
WHERE (run_ts, subject) = (SELECT (run_ts, subject) FROM author_staging ORDER BY run_ts, subject LIMIT 1)"""

WAREHOUSE_SIZES_SQL = """SELECT 'publisher' AS table_name, count(*)::BIGINT AS n_rows FROM publisher
UNION ALL SELECT 'journal', count(*)::BIGINT FROM journal
UNION ALL SELECT 'author', count(*)::BIGINT FROM author
UNION ALL SELECT 'articles', count(*)::BIGINT FROM articles"""

ALL_ARTICLES_SQL = "SELECT * FROM articles"


def landing_reconciliation(spark: SparkSession, folder: str, start: str = FIRST_DAY, end: str = LAST_DAY) -> DataFrame:
    """Per landed or expected batch: DOIs the source selects against DOIs that landed in ok files."""
    expected = extract(_works(spark, folder), SUBJECTS, start, end).select("subject", "ds", "doi")
    landed = landed_records(_landed(spark, folder), keep=("subject", "ds")).select("subject", "ds", "doi")
    in_range = F.col("ds").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return audits.landing_reconciliation(expected, landed.where(in_range))


def dimension_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Publisher and journal names that differ only in case or spacing."""
    return audits.dimension_name_variants(read_table(spark, folder, "publisher"), read_table(spark, folder, "journal"))


def stale_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches with files that landed after their last successful article load."""
    return runs.stale_batches(_landed(spark, folder), read_table(spark, folder, "task_runs"))


def orcid_variants(spark: SparkSession, folder: str) -> DataFrame:
    """ORCIDs that the staged authors of all works carry under several author keys."""
    return audits.orcid_variants(author_dedup(spark, folder))
