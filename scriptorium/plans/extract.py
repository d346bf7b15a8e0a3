"""Extraction: the works of each subject and creation day, as daily batches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from scriptorium.functions.sqltext import WORK_SELECT, iso_date_sql, subjects_sql
from scriptorium.operators.works import created_date, explode_subjects, filter_created, filter_type, select_fields
from scriptorium.schemas import FIRST_DAY, LAST_DAY, SUBJECTS, WORK_FIELDS


def extract_works(
    works: DataFrame,
    subjects: Sequence[str] = SUBJECTS,
    start: str | dt.date = FIRST_DAY,
    end: str | dt.date = LAST_DAY,
    work_type: str = "journal-article",
) -> DataFrame:
    """Journal articles of each subject created in [start, end], one row per (subject, work).

    A work whose journal title matches several subjects appears under each.
    Output: subject (slug), ds (creation day) and the 13 work fields.
    """
    selected = filter_created(select_fields(filter_type(works, work_type)), start, end)
    out = explode_subjects(selected.withColumn("ds", created_date()), ["ds", *WORK_FIELDS], subjects)
    return out.select("subject", "ds", *WORK_FIELDS)


# Check SQL (DuckDB): journal articles per matching subject over the default day range.

EXTRACTED_WORKS_SQL = f"""SELECT unnest({subjects_sql()}) AS subject, {iso_date_sql('created.date_time')} AS ds, {WORK_SELECT}
FROM works
WHERE type = 'journal-article'
  AND {iso_date_sql('created.date_time')} BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'"""
