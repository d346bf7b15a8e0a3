"""Selection of source works: fields, type, creation day and subject."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.dates import iso_date
from scriptorium.functions.sqltext import WORK_SELECT, iso_date_sql, matches_sql
from scriptorium.functions.text import keyword_tokens, matches_keyword, slug_text, tokens
from scriptorium.schemas import SUBJECTS, WORK_FIELDS

Day = str | dt.date


def select_fields(works: DataFrame, fields: Sequence[str] = WORK_FIELDS) -> DataFrame:
    """Keep the selected top-level work fields, in order; nested fields stay whole."""
    return works.select(*[F.col(f) for f in fields])


def filter_type(works: DataFrame, work_type: str = "journal-article") -> DataFrame:
    """Keep works whose ``type`` equals ``work_type`` exactly (case and spaces count)."""
    return works.where(F.col("type") == F.lit(work_type))


def created_date() -> Column:
    """Creation day of a work, parsed from ``created.date_time``."""
    return iso_date(F.col("created").getField("date_time"))


def filter_created(works: DataFrame, start: Day, end: Day) -> DataFrame:
    """Keep works created within the inclusive day range [start, end].

    Works with an unparseable creation time are dropped; ``start > end`` keeps none.
    """
    d, text = created_date(), F.col("created").getField("date_time")
    # Implied by the exact check, this plain text range reaches the Parquet reader, which can skip row groups.
    next_day = (dt.date.fromisoformat(str(end)) + dt.timedelta(days=1)).isoformat()
    coarse = (text >= F.lit(str(start))) & (text < F.lit(next_day))
    return works.where(coarse).where(d.between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))


def search_subject(works: DataFrame, keyword: str = "Economics", match: str = "any") -> DataFrame:
    """Keep works whose journal title contains ``keyword`` as whole, case-free tokens."""
    return works.where(matches_keyword("container_title", keyword, match))


def title_tokens() -> Column:
    """All tokens of all journal titles of a work (empty for a NULL or empty list)."""
    titles = F.coalesce(F.col("container_title"), F.array().cast("array<string>"))
    return F.flatten(F.transform(titles, lambda t: F.coalesce(tokens(t), F.array().cast("array<string>"))))


def matched_subjects(subjects: Sequence[str] = SUBJECTS, token_col: str | None = None) -> Column:
    """Array of the slugs of all subjects a work's journal title matches.

    A subject matches when any of its tokens occurs in some journal title, so
    the union of all titles' tokens is tested. Pass ``token_col`` naming a
    column that already holds :func:`title_tokens` to tokenize each work once
    for all subjects.
    """
    all_tokens = F.col(token_col) if token_col else title_tokens()
    hits = [
        F.when(
            F.arrays_overlap(all_tokens, F.array(*[F.lit(t) for t in keyword_tokens(s)])),
            F.lit(slug_text(s)),
        )
        for s in subjects
    ]
    return F.filter(F.array(*hits), lambda s: s.isNotNull())


def explode_subjects(works: DataFrame, keep: Sequence, subjects: Sequence[str] = SUBJECTS) -> DataFrame:
    """One row per (matching subject, work) with ``subject`` and ``keep``.

    Titles are tokenized once per work into their own column. The outer
    explode plus a filter on its output is deliberate: an inner explode would
    let the optimizer push a non-empty check, and with it a second
    tokenization, below the projection.
    """
    tokenized = works.withColumn("_tokens", title_tokens())
    exploded = tokenized.select(
        F.explode_outer(matched_subjects(subjects, "_tokens")).alias("subject"), *keep
    )
    return exploded.where(F.col("subject").isNotNull())


# Check SQL (DuckDB) for the work selections.


SELECTED_FIELDS_SQL = f"SELECT {WORK_SELECT} FROM works"
JOURNAL_ARTICLES_SQL = f"SELECT {WORK_SELECT} FROM works WHERE type = 'journal-article'"
CREATED_ON_FIRST_DAY_SQL = (
    f"SELECT {WORK_SELECT} FROM works "
    f"WHERE {iso_date_sql('created.date_time')} BETWEEN DATE '2021-11-17' AND DATE '2021-11-17'"
)
ECONOMICS_WORKS_SQL = f"SELECT {WORK_SELECT} FROM works WHERE {matches_sql('container_title', 'Economics')}"
