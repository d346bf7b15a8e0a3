"""Updating a warehouse from its source: made-up rows, plain Python, and the law that a second run changes nothing."""

import datetime as dt
import uuid
from collections import defaultdict
from scriptorium.plans import journal
from scriptorium.plans.extract import extract_works
from scriptorium.plans.upsert import CHANGE_COLUMNS, upsert_warehouse
from scriptorium.schemas import WAREHOUSE, WORK
from scriptorium.session import run_dir
from scriptorium.sources.warehouse import Warehouse
from scriptorium.tables import read_table


def warehouse(spark, author, articles):
    wh = Warehouse(spark, run_dir(spark, "wh"), database=f"upsert_{uuid.uuid4().hex[:8]}")
    wh.create()
    wh.seed("author", author)
    wh.seed("articles", articles)
    return wh


def held(wh):
    return {t: {r[0]: r.asDict() for r in wh.table(t).collect()} for t in ("author", "articles")}


def test_made_up_rows(spark):
    day = lambda d: {"date_parts": None, "date_time": f"2021-12-{d:02}T00:00:00Z"} if d else None
    person = lambda given, orcid, *places: {"given": given, "family": "F", "orcid": orcid, "affiliation": [{"name": p} for p in places]}
    base = dict.fromkeys(WORK.names) | {"type": "journal-article", "container_title": ["Economics"], "created": day(1)}
    works = [
        base | {"doi": "D/a", "title": ["old"], "url": "u1", "deposited": day(2), "author": [person("A", "1", "Old"), person("B", None, "X")]},
        base | {"doi": "d/A", "title": ["new"], "url": "", "deposited": day(3), "author": [person("A", "1", "New"), person("C", "3", "")]},
        base | {"doi": "d/a", "title": ["tie"], "deposited": day(3), "author": [person("A", "1", "Tie")]},
        base | {"doi": "d/n", "title": None, "author": None},
        base | {"doi": "d/same", "title": ["kept"], "author": []},
    ]
    stored = dict.fromkeys(WAREHOUSE["articles"].names)
    articles = [
        stored | {"article_id": 5, "doi": "D/A", "title": "first", "uri": "u0", "journal_id": 7, "date_indexed": dt.date(2020, 1, 1)},
        stored | {"article_id": 6, "doi": "d/a", "title": "second"},
        stored | {"article_id": 7, "doi": "d/same", "title": "kept", "date_created": dt.date(2021, 12, 1)},
        stored | {"article_id": 8, "doi": "d/other", "title": "other"},
    ]
    author = [(1, "A", "F", None, "1"), (2, "B", "F", "Y", None), (3, "A", "F", "Z", "9")]
    wh = warehouse(spark, spark.createDataFrame(author, WAREHOUSE["author"]), spark.createDataFrame(articles, WAREHOUSE["articles"]))
    before = held(wh)
    source = spark.createDataFrame(works, WORK)
    changed = upsert_warehouse(source, wh)
    assert tuple(changed.columns) == CHANGE_COLUMNS
    got = sorted((r.table_name, r.action, r.author_id or r.article_id) for r in changed.collect())
    assert got == [("articles", "insert", 9), ("articles", "update", 5), ("articles", "update", 6), ("author", "insert", 4), ("author", "update", 1)]
    new = {"title": "new", "uri": "u1", "date_created": dt.date(2021, 12, 1), "date_deposited": dt.date(2021, 12, 3)}
    before["articles"][5] |= new
    before["articles"][6] |= new
    before["articles"][9] = stored | {"article_id": 9, "doi": "d/n", "title": "", "date_created": dt.date(2021, 12, 1)}
    before["author"][1]["organization"] = "New"
    before["author"][4] = {"author_id": 4, "given_name": "C", "family_name": "F", "organization": None, "orc_id": "3"}
    assert held(wh) == before
    assert upsert_warehouse(source, wh).isEmpty() and held(wh) == before
    assert upsert_warehouse(source.limit(0), wh).isEmpty()


def newest(rows, names):
    """Each column's value from the newest row that has one, the smallest on ties."""
    age = lambda r: (r["date_deposited"] or dt.date.min, r["date_indexed"] or dt.date.min)
    found = {}
    for name in names:
        known = [r for r in rows if r[name] not in (None, "")]
        top = max(map(age, known), default=None)
        found[name] = min((r[name] for r in known if age(r) == top), default=None)
    return found


def test_interrupted_replacement(spark):
    row = lambda n, org: (n, "A", "B", org, None)
    wh = warehouse(spark, spark.createDataFrame([row(1, "X")], WAREHOUSE["author"]), spark.createDataFrame([], WAREHOUSE["articles"]))
    # As if a job had stopped after its rows were complete.
    spark.createDataFrame([row(1, "Y"), row(2, "Z")], WAREHOUSE["author"]).write.parquet(f"{wh.root}/replacements/author/one/rows")
    journal.finish(wh)
    assert sorted(r.organization for r in wh.table("author").collect()) == ["Y", "Z"]
    wh.append("author", spark.createDataFrame([row(3, "W")], WAREHOUSE["author"]))
    journal.finish(wh)
    assert wh.table("author").count() == 3
