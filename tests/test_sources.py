"""Landed files, the landing area, the warehouse, staging tables and JDBC, on rows built here."""

import uuid

import pytest
from pyspark.sql import functions as F

from scriptorium.plans.extract import extract_works
from scriptorium.session import run_dir
from scriptorium.sources.landing import land_works, read_batch, read_landing
from scriptorium.sources.warehouse import Warehouse, staging_name
from scriptorium.tables import read_table

# Made-up landed bodies: array, JSON Lines, empty, truncated, mistyped, non-object, Unicode.
BODIES = [
    ("economics", "2021-11-17", "e/1.json", '[{"doi":"10.5555/a","title":["Ä café"]},{"doi":"10.5555/b","extra":1}]'),
    ("economics", "2021-11-17", "e/2.json", '{"doi":"10.5555/c"}\n{"doi":null,"title":["x"]}'),
    ("economics", "2021-11-18", "e/3.json", "[]"),
    ("philosophy", "2021-11-17", "p/1.json", '[{"doi":"10.5555/d","title":["T"]'),
    ("philosophy", "2021-11-17", "p/2.json", '[{"doi":"10.5555/e","title":"plain"}]'),
    ("philosophy", "2021-11-18", "p/3.json", "[1, 2]"),
]


@pytest.fixture(scope="module")
def files(spark):
    df = spark.createDataFrame(BODIES, "subject string, ds string, path string, body string")
    return df.withColumn("ds", F.col("ds").cast("date"))


def test_landing_sink_rerun_law(spark, sf001):
    works = read_table(spark, sf001, "works")
    root = run_dir(spark, "landing")
    days = ["2021-11-17", "2021-11-18"]
    listed = [(s, d) for d in days for s in ("economics", "information_technology", "philosophy")]
    batches = extract_works(works, start=days[0], end=days[1])
    land_works(batches, root, listed)
    landed = read_landing(spark, root)
    cols = ["subject", "ds", "doi", "title"]
    assert sorted(map(tuple, landed.select(*cols).collect()), key=repr) == sorted(
        map(tuple, batches.select(*cols).collect()), key=repr
    )
    keep = read_batch(spark, root, "economics", days[1]).count()
    # Rerun the first day with no rows: its batches become empty, the second day stays.
    land_works(batches.limit(0), root, [(s, days[0]) for s in ("economics", "information_technology", "philosophy")])
    after = read_landing(spark, root)
    assert after.where(F.col("ds") == F.lit(days[0]).cast("date")).count() == 0
    assert read_batch(spark, root, "economics", days[1]).count() == keep


def test_warehouse_create_keeps_rows(spark, sf001):
    wh = Warehouse(spark, run_dir(spark, "wh"), database=f"wh_{uuid.uuid4().hex[:8]}")
    wh.create()
    wh.seed("publisher", read_table(spark, sf001, "publisher"))
    first = {r["table_name"]: r["n_rows"] for r in wh.create().collect()}
    second = {r["table_name"]: r["n_rows"] for r in wh.create().collect()}
    assert first == second == {"publisher": 125, "journal": 0, "author": 0, "articles": 0}


def test_fact_append_by_name_fills_nulls(spark):
    wh = Warehouse(spark, run_dir(spark, "wh"), database=f"wh_{uuid.uuid4().hex[:8]}")
    wh.create()
    rows = spark.createDataFrame([(1, "T", "d", None)], "article_id bigint, title string, doi string, uri string")
    wh.append("articles", rows.select("uri", "doi", "title", "article_id"))
    wh.append("articles", rows)
    got = wh.table("articles").collect()
    assert len(got) == 2
    assert all(r["title"] == "T" and r["doi"] == "d" and r["publisher_id"] is None and r["print_issn"] is None for r in got)


def test_staging_overwrite_replaces(spark):
    wh = Warehouse(spark, run_dir(spark, "wh"), database=f"wh_{uuid.uuid4().hex[:8]}")
    wh.create_database()
    rows = spark.createDataFrame([("A", "B", None, "O")], "given_name string, family_name string, organization string, orc_id string")
    name = staging_name("2021-11-17T00:00:00", "economics")
    assert name == "author_20211117T000000_economics"
    wh.write_staging(rows, name)
    wh.write_staging(rows, name)
    assert wh.read_staging(name).count() == 1
    assert wh.read_staging(staging_name("2021-11-18T00:00:00", "economics")).count() == 0
