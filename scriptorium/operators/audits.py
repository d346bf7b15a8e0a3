"""Audits of sources and of the warehouse: the known weak spots of the load.

Exact-match keys treat a corrected title, another DOI spelling or a missing
ORCID as a new entity, and the author load never updates what it stored.
These reports measure each of those effects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.sqltext import FLATTENED_AUTHORS_CTE, subjects_sql
from scriptorium.operators.works import explode_subjects
from scriptorium.schemas import AUTHOR_KEY


def subject_overlap(works: DataFrame) -> DataFrame:
    """DOIs whose journal titles match two or more subjects, with the sorted slugs."""
    per_row = explode_subjects(works, ["doi"])
    return (
        per_row.groupBy("doi")
        .agg(F.array_sort(F.collect_set("subject")).alias("subjects"))
        .withColumn("n_subjects", F.size("subjects").cast("int"))
        .where(F.col("n_subjects") >= 2)
    )


def doi_case_conflicts(works: DataFrame) -> DataFrame:
    """DOIs written in more than one letter case, with their spellings and row count.

    Pre-aggregates to one row per exact spelling before grouping by the
    lower-case form, so a hot DOI costs one row per spelling in the shuffle.
    """
    spellings = works.groupBy("doi").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.groupBy(F.lower("doi").alias("doi_lower"))
        .agg(
            F.array_sort(F.collect_list("doi")).alias("spellings"),
            F.sum("n").alias("n_rows"),
        )
        .where(F.size("spellings") >= 2)
    )


def title_revisions(articles: DataFrame) -> DataFrame:
    """DOIs held under two or more distinct titles, with the sorted titles and row count."""
    per_title = articles.groupBy("doi", "title").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_title.groupBy("doi")
        .agg(
            F.count(F.lit(1)).alias("n_titles"),
            F.array_sort(F.collect_list("title")).alias("titles"),
            F.sum("n").alias("n_rows"),
        )
        .where(F.col("n_titles") >= 2)
    )


def null_orcid_repeats(author: DataFrame) -> DataFrame:
    """Names without ORCID that the author dimension holds two or more times."""
    return (
        author.where(F.col("orc_id").isNull())
        .groupBy("given_name", "family_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("organization").alias("n_organizations"),
            F.min("author_id").alias("first_author_id"),
        )
        .where(F.col("n_rows") >= 2)
    )


def compact_authors(author: DataFrame) -> DataFrame:
    """One row per author key (NULL ORCIDs equal): first stored key and its organization."""
    first = F.min_by(F.struct("author_id", "organization"), "author_id")
    return (
        author.groupBy(*AUTHOR_KEY)
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("n_merged"))
        .select(
            *AUTHOR_KEY,
            F.col("_first.author_id").alias("author_id"),
            F.col("_first.organization").alias("organization"),
            "n_merged",
        )
    )


def organization_drift(staging: DataFrame, author: DataFrame) -> DataFrame:
    """Staged organizations that differ from the one the author dimension keeps.

    Staged rows are first reduced to one row per (key, organization) with the
    first run time and run count, so the join sees each key once per
    organization no matter how many runs repeat it.
    """
    staged = (
        staging.where(F.col("orc_id").isNotNull())
        .groupBy(*AUTHOR_KEY, F.col("organization").alias("staged_organization"))
        .agg(F.min("run_ts").alias("first_run_ts"), F.countDistinct("run_ts").alias("n_runs"))
    )
    stored = (
        author.where(F.col("orc_id").isNotNull())
        .groupBy(*AUTHOR_KEY)
        .agg(F.min_by("organization", "author_id").alias("stored_organization"))
    )
    paired = staged.join(stored, list(AUTHOR_KEY), "inner")
    drift = ~F.col("staged_organization").eqNullSafe(F.col("stored_organization"))
    return paired.where(drift).select(
        *AUTHOR_KEY, "staged_organization", "stored_organization", "first_run_ts", "n_runs"
    )


# Check SQL (DuckDB) for the audits.

SUBJECT_OVERLAP_SQL = f"""WITH m AS (SELECT doi, unnest({subjects_sql()}) AS subject FROM works)
SELECT doi, list_sort(list(DISTINCT subject)) AS subjects, count(DISTINCT subject)::INTEGER AS n_subjects
FROM m GROUP BY doi HAVING count(DISTINCT subject) >= 2"""

DOI_CASE_CONFLICTS_SQL = """SELECT lower(doi) AS doi_lower, list_sort(list(DISTINCT doi)) AS spellings, count(*)::BIGINT AS n_rows
FROM works GROUP BY lower(doi) HAVING count(DISTINCT doi) >= 2"""

TITLE_REVISIONS_SQL = """SELECT doi, count(DISTINCT title)::BIGINT AS n_titles, list_sort(list(DISTINCT title)) AS titles,
       count(*)::BIGINT AS n_rows
FROM articles GROUP BY doi HAVING count(DISTINCT title) >= 2"""

NULL_ORCID_REPEATS_SQL = """SELECT given_name, family_name, count(*)::BIGINT AS n_rows,
       count(DISTINCT organization)::BIGINT AS n_organizations, min(author_id) AS first_author_id
FROM author WHERE orc_id IS NULL GROUP BY given_name, family_name HAVING count(*) >= 2"""

COMPACT_AUTHORS_SQL = """WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY given_name, family_name, orc_id ORDER BY author_id) AS rn,
         count(*) OVER (PARTITION BY given_name, family_name, orc_id) AS n_merged
  FROM author
)
SELECT given_name, family_name, orc_id, author_id, organization, n_merged::BIGINT AS n_merged
FROM ranked WHERE rn = 1"""

ORGANIZATION_DRIFT_SQL = """WITH stored AS (
  SELECT given_name, family_name, orc_id, organization AS stored_organization FROM (
    SELECT *, row_number() OVER (PARTITION BY given_name, family_name, orc_id ORDER BY author_id) AS rn
    FROM author WHERE orc_id IS NOT NULL) WHERE rn = 1
)
SELECT s.given_name, s.family_name, s.orc_id, s.organization AS staged_organization, t.stored_organization,
       min(s.run_ts) AS first_run_ts, count(DISTINCT s.run_ts)::BIGINT AS n_runs
FROM author_staging s JOIN stored t
  ON s.given_name = t.given_name AND s.family_name = t.family_name AND s.orc_id = t.orc_id
WHERE s.organization IS DISTINCT FROM t.stored_organization
GROUP BY s.given_name, s.family_name, s.orc_id, s.organization, t.stored_organization"""


def landing_reconciliation(expected: DataFrame, landed: DataFrame) -> DataFrame:
    """Per batch, DOIs the source selects against DOIs that landed.

    ``expected`` and ``landed`` hold (subject, ds, doi). Each side is reduced
    to distinct (batch, doi) first; the full outer join is keyed by the DOI
    too, so even a hot batch spreads over many tasks. One row per batch
    present on either side.
    """
    exp = expected.select("subject", "ds", "doi").where(F.col("doi").isNotNull()).distinct().withColumn("_e", F.lit(1))
    got = landed.select("subject", "ds", "doi").where(F.col("doi").isNotNull()).distinct().withColumn("_l", F.lit(1))
    both = exp.join(got, ["subject", "ds", "doi"], "full_outer")
    return both.groupBy("subject", "ds").agg(
        F.count("_e").alias("n_expected"),
        F.count("_l").alias("n_landed"),
        F.count(F.when(F.col("_l").isNull(), F.lit(1))).alias("n_missing"),
        F.count(F.when(F.col("_e").isNull(), F.lit(1))).alias("n_unexpected"),
    )


def _loose(c: str) -> F.Column:
    return F.lower(F.trim(F.regexp_replace(F.col(c), r"\s+", " ")))


def dimension_name_variants(publisher: DataFrame, journal: DataFrame) -> DataFrame:
    """Dimension names that differ only in letter case or spacing, grouped per loose form.

    Exact-match loads add such variants as separate rows; this lists them with
    their keys so they can be merged.
    """

    def variants(dim: DataFrame, table: str, id_col: str, name_col: str) -> DataFrame:
        return (
            dim.groupBy(_loose(name_col).alias("loose_name"))
            .agg(
                F.array_sort(F.collect_set(name_col)).alias("names"),
                F.array_sort(F.collect_list(id_col)).alias("ids"),
            )
            .where(F.size("names") >= 2)
            .select(F.lit(table).alias("table_name"), "loose_name", "names", "ids")
        )

    return variants(publisher, "publisher", "publisher_id", "publisher_name").unionByName(
        variants(journal, "journal", "journal_id", "journal_name")
    )


DIMENSION_NAME_VARIANTS_SQL = """WITH d AS (
  SELECT 'publisher' AS table_name, publisher_id AS id, publisher_name AS name FROM publisher
  UNION ALL SELECT 'journal', journal_id, journal_name FROM journal
)
SELECT table_name, lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))) AS loose_name,
       list_sort(list(DISTINCT name)) AS names, list_sort(list(id)) AS ids
FROM d GROUP BY table_name, loose_name HAVING count(DISTINCT name) >= 2"""


def bare_orcid(c: str) -> F.Column:
    """ORCID without any URL prefix (everything up to the last '/') and outer spaces."""
    return F.trim(F.regexp_replace(F.col(c), r"^.*/", ""), F.lit(" "))


def orcid_variants(staged: DataFrame) -> DataFrame:
    """Bare ORCIDs that staged authors carry under two or more author keys.

    ``staged`` holds distinct (given_name, family_name, orc_id) keys. The load
    creates one author row per key, so an ORCID written with and without its
    URL prefix, or with names differing in case, spacing or Unicode form,
    becomes several rows for one person. Output: the bare ORCID, the number of
    keys, the distinct ORCID spellings (sorted) and the number of distinct names.
    """
    keyed = staged.where(F.col("orc_id").isNotNull()).select(
        bare_orcid("orc_id").alias("orcid"), "given_name", "family_name", "orc_id"
    ).distinct()
    return (
        keyed.groupBy("orcid")
        .agg(
            F.count(F.lit(1)).alias("n_keys"),
            F.array_sort(F.collect_set("orc_id")).alias("spellings"),
            F.countDistinct("given_name", "family_name").alias("n_names"),
        )
        .where(F.col("n_keys") >= 2)
    )


ORCID_VARIANTS_SQL = f"""WITH {FLATTENED_AUTHORS_CTE},
keyed AS (
  SELECT DISTINCT trim(regexp_replace(orc_id, '^.*/', ''), ' ') AS orcid, given_name, family_name, orc_id
  FROM flat WHERE given_name IS NOT NULL AND family_name IS NOT NULL AND orc_id IS NOT NULL
)
SELECT orcid, count(*)::BIGINT AS n_keys, list_sort(list(DISTINCT orc_id)) AS spellings,
       count(DISTINCT (given_name, family_name))::BIGINT AS n_names
FROM keyed GROUP BY orcid HAVING count(*) >= 2"""
