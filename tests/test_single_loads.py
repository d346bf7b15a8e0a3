"""Loads of one step against plain Python: what they return is what they add, and stored rows stay."""

import datetime as dt
import uuid
from collections import Counter

import pytest
from scriptorium.plans.daily import strict_rerun_check
from scriptorium.schemas import WAREHOUSE, WORK
from scriptorium.session import run_dir
from scriptorium.sources.warehouse import Warehouse
from scriptorium.tables import read_table

DAY = dt.date(2021, 11, 17)


def warehouse(spark, **rows):
    """A new warehouse that holds the given rows."""
    wh = Warehouse(spark, run_dir(spark, "wh"), database=f"single_{uuid.uuid4().hex[:8]}")
    wh.create()
    for table, held in rows.items():
        wh.seed(table, held if hasattr(held, "columns") else spark.createDataFrame(held, WAREHOUSE[table]))
    return wh


def check_added(wh, table, before, added, columns):
    """``added`` is what the table gained, under new and distinct keys; returns the rows without keys."""
    key = WAREHOUSE[table].names[0]
    added = added.collect()
    after = Counter(map(tuple, wh.table(table).collect()))
    gained = after - Counter(before)
    assert not Counter(before) - after and sum(gained.values()) == len(added)
    ids = [r[key] for r in added]
    assert len(set(ids)) == len(ids) and min(ids, default=10**9) > max((b[0] for b in before), default=0)
    assert {g[0] for g in gained} == set(ids)
    return Counter(tuple(r[c] for c in columns) for r in added)


# Works made up for the test: a repeat, a stored article, names that differ in outer spaces, typed ISSNs.
def made_up(spark):
    at = lambda time: {"date_parts": None, "date_time": time}
    empty = dict.fromkeys(WORK.names) | {"type": "journal-article", "created": at("2021-11-17T10:00:00Z")}
    rows = [
        {"doi": "a", "url": "u/a", "title": ["A", "B"], "publisher": " Press ", "container_title": ["Economics Today", "ET"], "issn_type": [{"type": "print", "value": "1"}, {"type": "electronic", "value": "2"}]},
        {"doi": "a", "url": "u/a", "title": ["A", "B"], "publisher": " Press ", "container_title": ["Economics Today", "ET"], "issn_type": [{"type": "print", "value": "1"}, {"type": "electronic", "value": "2"}]},
        {"doi": "b", "url": "u/b", "title": ["Old"], "publisher": "House", "container_title": ["New Economics"]},
        {"doi": "c", "url": None, "title": None, "publisher": "", "container_title": ["New Economics"], "deposited": at("n/a")},
    ]
    return spark.createDataFrame([empty | r for r in rows], WORK)


def stored_articles():
    base = dict.fromkeys(WAREHOUSE["articles"].names)
    return [base | {"article_id": 7, "title": "Old", "doi": "b", "uri": "u/b"}, base | {"article_id": 3, "title": "", "doi": "c"}]


def test_strict_rerun(spark):
    wh = warehouse(spark, articles=stored_articles())
    rows = strict_rerun_check(made_up(spark), wh, run_dir(spark, "landing"), DAY)
    assert sorted(map(tuple, rows.collect())) == [("articles", 1, 0), ("author", 0, 0)]
