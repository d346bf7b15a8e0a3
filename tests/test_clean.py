"""Cleaning a warehouse: made-up rows with ties, NULLs and spellings, and the law that a second run changes nothing."""

import datetime as dt

from scriptorium.plans.clean import clean_warehouse
from scriptorium.schemas import WAREHOUSE
from scriptorium.session import run_dir
from scriptorium.tables import read_table

D = [dt.date(2021, 12, d) for d in range(1, 9)]


def test_made_up_rows(spark):
    publisher = spark.createDataFrame([(3, "Harbour  Press"), (1, "harbour press "), (2, "Harbour\tPress"), (5, "Café"), (6, "Café")], WAREHOUSE["publisher"])
    journal = spark.createDataFrame([(7, "J")], WAREHOUSE["journal"])
    author = spark.createDataFrame([(2, "A", "B", "X", None), (1, "A", "B", None, None)], "author_id long, given_name string, family_name string, organization string, orc_id string")
    base = dict.fromkeys(WAREHOUSE["articles"].names)
    rows = [
        base | {"article_id": 4, "title": "old", "doi": "d/A", "uri": "u4", "publisher_id": 3, "date_deposited": D[1], "date_created": D[0]},
        base | {"article_id": 9, "title": "", "doi": "D/a", "publisher_id": 99, "journal_id": 7, "date_deposited": D[3]},
        base | {"article_id": 6, "title": "new", "doi": "d/a", "print_issn": "6", "date_deposited": D[3], "date_indexed": D[0]},
        base | {"article_id": 5, "title": "tie", "doi": "d/a", "print_issn": "5", "date_deposited": D[3], "date_indexed": D[0]},
        base | {"article_id": 8, "title": "", "doi": "x"},
    ]
    articles = spark.createDataFrame(rows, WAREHOUSE["articles"])
    root = run_dir(spark, "clean")
    got = {r["article_id"]: r.asDict() for r in clean_warehouse(articles, publisher, journal, author, root).collect()}
    assert got == {
        4: base | {"article_id": 4, "title": "new", "doi": "d/a", "uri": "u4", "publisher_id": 1, "journal_id": 7, "print_issn": "6", "date_created": D[0], "date_deposited": D[3], "date_indexed": D[0], "n_merged": 4},
        8: base | {"article_id": 8, "title": "", "doi": "x", "n_merged": 1},
    }
    assert sorted(r["publisher_id"] for r in spark.read.parquet(f"{root}/publisher").collect()) == [1, 5, 6]
    assert [(r["author_id"], r["organization"]) for r in spark.read.parquet(f"{root}/author").collect()] == [(1, None)]


def test_cleaning_twice_changes_nothing(spark, sf001):
    tables = [read_table(spark, sf001, t) for t in ("articles", "publisher", "journal", "author")]
    first, second = run_dir(spark, "clean"), run_dir(spark, "clean")
    once = clean_warehouse(*tables, first)
    tables = [spark.read.parquet(f"{first}/{t}") for t in ("articles", "publisher", "journal", "author")]
    twice = clean_warehouse(once.drop("n_merged"), *tables[1:3], tables[3].drop("n_merged"), second)
    rows = lambda df: sorted(map(tuple, df.drop("n_merged").collect()), key=repr)
    assert rows(once) == rows(twice) and once.count() < read_table(spark, sf001, "articles").count()
    assert twice.where("n_merged != 1").isEmpty()
    for t in ("publisher", "journal", "author"):
        assert rows(spark.read.parquet(f"{first}/{t}")) == rows(spark.read.parquet(f"{second}/{t}"))
