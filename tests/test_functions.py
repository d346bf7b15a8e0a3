"""Laws of the column functions, on small rows built here (including odd ones)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scriptorium.functions import day_of_week, first_field, iso_date, join_text, matches_keyword, slug, trim_spaces


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,day",
    [
        ("2021-11-17T23:59:59Z", dt.date(2021, 11, 17)),
        ("2021-11-17T00:00:00Z", dt.date(2021, 11, 17)),
        ("n/a", None),
        ("2021-11-17T10:00:00.835Z", None),
        ("2021-11-17T10:00:00+00:00", None),
        ("2021-11-17", None),
        ("2021-02-30T00:00:00Z", None),
        (None, None),
    ],
)
def test_iso_date(spark, text, day):
    assert one(spark, iso_date(F.col("v")), text) == day


def test_iso_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert one(spark, iso_date(F.col("v")), "2021-11-17T23:59:59Z") == dt.date(2021, 11, 17)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_trim_only_spaces_and_idempotent(spark):
    for raw, want in [("  Ana ", "Ana"), ("\tAna", "\tAna"), (" Ana", " Ana"), ("   ", ""), (None, None)]:
        assert one(spark, trim_spaces(F.col("v")), raw) == want
        assert one(spark, trim_spaces(trim_spaces(F.col("v"))), raw) == want


def test_join_text(spark):
    schema = "v array<string>"
    assert one(spark, join_text(F.col("v")), ["a", None, "b, c"], schema) == "a,b, c"
    assert one(spark, join_text(F.col("v")), [], schema) == ""
    assert one(spark, join_text(F.col("v")), None, schema) == ""


def test_first_field_never_errors(spark):
    schema = "v array<struct<name:string>>"
    assert one(spark, first_field(F.col("v"), "name"), [("X",), ("Y",)], schema) == "X"
    assert one(spark, first_field(F.col("v"), "name"), [], schema) is None
    assert one(spark, first_field(F.col("v"), "name"), None, schema) is None


def test_slug(spark):
    assert one(spark, slug(F.col("v")), "Information Technology") == "information_technology"
    assert one(spark, slug(F.col("v")), " A\tB-C ") == "_a\tb-c_"


@pytest.mark.parametrize(
    "title,hit",
    [
        ("Bio-Economics Review", True),
        ("ECONOMICS", True),
        ("Journal of Economics and Policy", True),
        ("Economic History", False),
        ("Econometrics", False),
        ("Économie", False),
    ],
)
def test_subject_tokens(spark, title, hit):
    assert one(spark, matches_keyword(F.col("v"), "Economics"), [title], "v array<string>") is hit


def test_subject_match_any_and_all(spark):
    titles = ["Journal of Technology"]
    schema = "v array<string>"
    assert one(spark, matches_keyword(F.col("v"), "Information Technology", "any"), titles, schema) is True
    assert one(spark, matches_keyword(F.col("v"), "Information Technology", "all"), titles, schema) is False
    assert one(spark, matches_keyword(F.col("v"), "Economics"), None, schema) is False
    assert one(spark, matches_keyword(F.col("v"), "Economics"), [], schema) is False


def test_day_of_week(spark):
    assert one(spark, day_of_week(F.col("v")), "2021-1-5") == "Tuesday"
    assert one(spark, day_of_week(F.col("v")), "2021-11-17") == "Wednesday"
    with pytest.raises(Exception):
        one(spark, day_of_week(F.col("v")), "2021/11/17")
