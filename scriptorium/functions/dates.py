"""Date expressions: exact ISO parsing, weekday names and batch labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scriptorium.functions.text import _col

ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
"""The only timestamp text form that yields a date."""


def iso_date(c: Column | str) -> Column:
    """Calendar day of ``yyyy-MM-ddTHH:mm:ssZ`` text, else NULL; never raises.

    The day is read as written: the trailing Z is matched as a literal, so the
    result does not depend on the session time zone.
    """
    text = _col(c)
    parsed = F.try_to_date(text, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return F.when(text.rlike(ISO_INSTANT), parsed)


def parse_ymd(c: Column | str) -> Column:
    """Date of year-month-day text with one- or two-digit month and day.

    Text that is not such a date raises an error, whatever the ANSI setting.
    """
    text = _col(c)
    parsed = F.try_to_date(text, "yyyy-M-d")
    ok = text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$") & parsed.isNotNull()
    return F.when(text.isNull(), F.lit(None).cast("date")).when(ok, parsed).otherwise(
        F.raise_error(F.concat(F.lit("not a year-month-day date: "), text)).cast("date")
    )


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name (Monday ... Sunday) of a date or timestamp."""
    return F.date_format(_col(d), "EEEE")


def day_of_week(c: Column | str) -> Column:
    """Full English weekday name of year-month-day text; bad text raises."""
    return weekday_name(parse_ymd(c))


def staging_table_name(ts: Column | str, subject: Column | str) -> Column:
    """``author_<yyyyMMdd>T<HHmmss>_<subject>`` from a run time taken in UTC."""
    utc = F.to_utc_timestamp(_col(ts), F.current_timezone())
    return F.concat(F.lit("author_"), F.date_format(utc, "yyyyMMdd'T'HHmmss"), F.lit("_"), _col(subject))


def batch_labels(ds: Column | str, subject: Column | str) -> dict[str, Column]:
    """Lineage labels of a daily batch from its logical day and subject slug.

    ``ts_nodash`` is the logical day at midnight, ``landing_key`` the landed
    file's object key and ``staging_table`` the run's staging table.
    """
    day = _col(ds)
    ts_nodash = F.concat(F.date_format(day, "yyyyMMdd"), F.lit("T000000"))
    return {
        "ts_nodash": ts_nodash,
        "landing_key": F.concat(_col(subject), F.lit("/articles-"), F.date_format(day, "yyyy-MM-dd"), F.lit(".json")),
        "staging_table": F.concat(F.lit("author_"), ts_nodash, F.lit("_"), _col(subject)),
    }
