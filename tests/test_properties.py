"""Properties of the loads: sequential equals one pass, strict reruns add nothing,
keys do not depend on partitioning, estimates stay within their error."""

import uuid

from pyspark.sql import functions as F
from scriptorium.operators.joins import anti_join
from scriptorium.operators.keys import assign_keys, ordering
from scriptorium.plans.daily import backfill, daily_load
from scriptorium.session import run_dir
from scriptorium.sources.warehouse import Warehouse
from scriptorium.tables import read_table

DAYS = ["2021-11-17", "2021-11-18", "2021-11-19"]
AUTHOR_COLS = ["given_name", "family_name", "organization", "orc_id"]
ARTICLE_COLS = ["doi", "uri", "title", "date_created", "date_deposited", "date_indexed"]


def seeded(spark, folder):
    wh = Warehouse(spark, run_dir(spark, "prop"), database=f"prop_{uuid.uuid4().hex[:8]}")
    wh.create()
    wh.seed("author", read_table(spark, folder, "author"))
    wh.seed("articles", read_table(spark, folder, "articles"))
    return wh


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_backfill_equals_daily_loads_in_order(spark, sf001):
    works = read_table(spark, sf001, "works")
    one_by_one = seeded(spark, sf001)
    for day in DAYS:
        daily_load(works, one_by_one, run_dir(spark, "landing"), day)
    at_once = seeded(spark, sf001)
    added = backfill(works, at_once, run_dir(spark, "landing"), DAYS[0], DAYS[-1])
    assert added.count() > 0
    assert rows(one_by_one.table("author"), AUTHOR_COLS) == rows(at_once.table("author"), AUTHOR_COLS)
    assert rows(one_by_one.table("articles"), ARTICLE_COLS) == rows(at_once.table("articles"), ARTICLE_COLS)
    ids = [r[0] for r in at_once.table("author").select("author_id").collect()]
    assert len(ids) == len(set(ids))


def test_strict_backfill_rerun_adds_nothing(spark, sf001):
    works = read_table(spark, sf001, "works")
    wh = seeded(spark, sf001)
    first = backfill(works, wh, run_dir(spark, "landing"), DAYS[0], DAYS[-1], strict=True)
    assert first.count() > 0
    again = backfill(works, wh, run_dir(spark, "landing"), DAYS[0], DAYS[-1], strict=True)
    assert again.count() == 0


def test_default_rerun_adds_exactly_null_key_rows(spark, sf001):
    works = read_table(spark, sf001, "works")
    wh = seeded(spark, sf001)
    daily_load(works, wh, run_dir(spark, "landing"), DAYS[0])
    again = daily_load(works, wh, run_dir(spark, "landing"), DAYS[0])
    authors = again.where("table_name = 'author'")
    articles = again.where("table_name = 'articles'")
    assert authors.where(F.col("orc_id").isNotNull()).count() == 0
    assert articles.where(F.col("uri").isNotNull()).count() == 0


def test_empty_range_adds_nothing(spark, sf001):
    works = read_table(spark, sf001, "works")
    wh = seeded(spark, sf001)
    assert backfill(works, wh, run_dir(spark, "landing"), "2021-11-20", "2021-11-19").count() == 0


def test_keys_do_not_depend_on_partitioning(spark, sf001):
    staged = read_table(spark, sf001, "author_staging")
    order = ordering(["given_name", "family_name", "orc_id", "organization", "run_ts", "subject"])
    cols = ["author_id", "given_name", "family_name", "orc_id", "organization", "run_ts", "subject"]
    a = rows(assign_keys(staged.repartition(1), "author_id", order, start=100), cols)
    b = rows(assign_keys(staged.repartition(7), "author_id", order, start=100, partitions=5), cols)
    assert a == b
    ids = sorted(r[0] for r in a)
    assert ids == list(range(101, 101 + len(ids)))


def test_anti_join_null_rules(spark):
    incoming = spark.createDataFrame(
        [("t", "d", None), ("t", "d", "u"), ("t", "d", "u"), ("x", "d", "u")], "title string, doi string, uri string"
    )
    existing = spark.createDataFrame([("t", "d", None), ("t", "d", "u")], "title string, doi string, uri string")
    keys = ["title", "doi", "uri"]
    assert sorted(map(tuple, anti_join(incoming, existing, keys).collect()), key=repr) == sorted(
        [("t", "d", None), ("x", "d", "u")], key=repr
    )
    assert [tuple(r) for r in anti_join(incoming, existing, keys, null_safe=True).collect()] == [("x", "d", "u")]
    big = anti_join(incoming, existing, keys, limit=0)
    assert big.count() == 2
