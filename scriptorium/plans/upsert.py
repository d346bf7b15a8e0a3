"""Bring stored authors and articles up to date with the source.

The loads only insert, so corrections at the source never reach the warehouse. This
changes what the source has corrected and adds what is missing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.operators.articles import project_articles
from scriptorium.operators.authors import staged_authors
from scriptorium.operators.joins import anti_join, maybe_broadcast
from scriptorium.plans import journal
from scriptorium.plans.extract import extract_works
from scriptorium.plans.load import with_new_keys
from scriptorium.schemas import AUTHOR_KEY, CANDIDATE_COLUMNS, FIRST_DAY, LAST_DAY, LOAD_OUTPUT, SUBJECTS
from scriptorium.session import materialize
from scriptorium.sources.warehouse import Warehouse

CHANGE_COLUMNS = (
    "table_name", "action", "author_id", "given_name", "family_name", "organization", "orc_id",
    "article_id", "doi", "uri", "title", "date_created", "date_deposited", "date_indexed",
)

AGE = ("_deposited", "_indexed")
"""Days before 1970 of a row's dates: the newest row has the smallest ones, and unknown dates are the oldest."""


def _with_age(rows: DataFrame) -> DataFrame:
    before = lambda day: F.coalesce(-F.unix_date(day), F.lit(2**31 - 1))
    return rows.withColumn(AGE[0], before("date_deposited")).withColumn(AGE[1], before("date_indexed"))


def _newest(name: str) -> Column:
    """The value of the newest row that has one, the smallest on ties; NULL and '' are no values."""
    has_value = F.col(name).isNotNull() & (F.col(name).cast("string") != "")
    return F.min(F.when(has_value, F.struct(*AGE, name))).getField(name).alias(name)


def source_articles(works: DataFrame) -> DataFrame:
    """One candidate article for each DOI in lower case (``_doi``). Works without a DOI are left out."""
    rows = _with_age(project_articles(works)).where("doi != ''")
    return rows.groupBy(F.lower("doi").alias("_doi")).agg(*[_newest(c) for c in CANDIDATE_COLUMNS])


def source_authors(works: DataFrame) -> DataFrame:
    """One staged author for each name and ORCID (NULLs equal), with the newest organization. ``_row`` tells works apart."""
    rows = _with_age(project_articles(works, keep=("_row", "author")))
    return staged_authors(rows, by=("_row", *AGE)).groupBy(*AUTHOR_KEY).agg(_newest("organization"))


def _corrected(stored: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Stored rows with another value in the source, in their new state. Missing values change nothing."""
    new, _ = maybe_broadcast(source.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns]))
    value = {c: F.coalesce(f"_new_{c}", c) for c in columns}
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~value[c].eqNullSafe(F.col(c))
    return stored.join(new, list(keys)).where(differs).select(*[value.get(c, F.col(c)).alias(c) for c in stored.columns])


def _store(warehouse: Warehouse, table: str, key: str, updated: DataFrame, inserted: DataFrame) -> None:
    """Write the changes of a table; only corrections need its other rows written again."""
    if updated.isEmpty():
        warehouse.append(table, inserted)
        return
    ids, _ = maybe_broadcast(updated.select(key))
    kept = warehouse.table(table).join(ids, key, "left_anti")
    warehouse.replace(table, kept.unionByName(updated, allowMissingColumns=True).unionByName(inserted, allowMissingColumns=True))


def upsert_warehouse(
    works: DataFrame,
    warehouse: Warehouse,
    subjects: Sequence[str] = SUBJECTS,
    start: str | dt.date = FIRST_DAY,
    end: str | dt.date = LAST_DAY,
) -> DataFrame:
    """Update and insert authors and articles from the selected works; return each changed row in its new state.

    An article is known by its DOI in any letter case, and every stored row of it is
    corrected except for its DOI. Authors are known by their exact names and ORCID; only
    those with an ORCID get a new organization. A second run changes nothing.
    """
    journal.finish(warehouse)
    selected = materialize(extract_works(works, subjects, start, end).withColumn("_row", F.monotonically_increasing_id()))
    articles = warehouse.table("articles").withColumn("_doi", F.lower("doi"))
    author = warehouse.table("author")

    found = materialize(source_articles(selected))
    new_articles = anti_join(found, articles, ["_doi"]).withColumn("title", F.coalesce("title", F.lit(""))).drop("_doi")
    people = materialize(source_authors(selected))
    changes = {
        "author": (
            materialize(_corrected(author, people.where("orc_id != ''"), AUTHOR_KEY, ["organization"])),
            with_new_keys(anti_join(people, author, AUTHOR_KEY, null_safe=True), author, "author_id"),
        ),
        "articles": (
            materialize(_corrected(articles, found, ["_doi"], [c for c in CANDIDATE_COLUMNS if c != "doi"]).drop("_doi")),
            with_new_keys(new_articles, articles, "article_id"),
        ),
    }
    report = None
    for table, (updated, inserted) in changes.items():
        _store(warehouse, table, "author_id" if table == "author" else "article_id", updated, inserted)
        for action, rows in (("update", updated), ("insert", inserted)):
            named = rows.withColumn("table_name", F.lit(table)).withColumn("action", F.lit(action))
            typed = named.select(*[(F.col(c) if c in named.columns else F.lit(None).cast(LOAD_OUTPUT[c].dataType)).alias(c) for c in CHANGE_COLUMNS])
            report = typed if report is None else report.unionByName(typed)
    return report
