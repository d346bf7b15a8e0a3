"""Spark jobs without check SQL against plain-Python versions on the same tables."""

import collections
import datetime

import pytest
from pyspark.sql import functions as F
from scriptorium.plans.daily import daily_load
from scriptorium.session import run_dir
from scriptorium.tables import read_table
from tests import bruteforce as bf
from tests.test_properties import seeded

dt_first, dt_last = datetime.date(2021, 11, 17), datetime.date(2022, 2, 8)


def landed(data_dir):
    return bf.read_rows(f"{data_dir}/sf0.1/landed_files.parquet")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_daily_load_matches_sequential_python(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    day = "2021-11-17"
    works = bf.read_rows(f"{folder}/works.parquet")
    authors = {(a["given_name"], a["family_name"], a["orc_id"]) for a in bf.read_rows(f"{folder}/author.parquet")}
    articles = {(a["title"], a["doi"], a["uri"]) for a in bf.read_rows(f"{folder}/articles.parquet")}
    want_authors, want_articles = [], []
    for subject in ("Economics", "Information Technology", "Philosophy"):
        batch = [
            w for w in works
            if w["type"] == "journal-article"
            and str(bf.iso_date((w["created"] or {}).get("date_time"))) == day
            and bf.matches(w["container_title"], subject)
        ]
        for key, org in bf.staged(batch).items():
            if key[2] is None or key not in authors:
                want_authors.append((*key, org))
                if key[2] is not None:
                    authors.add(key)
        new = []
        for w in batch:
            c = bf.candidate(w)
            key = (c["title"], c["doi"], c["uri"])
            if c["uri"] is None or key not in articles:
                new.append(key + (c["date_created"],))
        articles |= {k[:3] for k in new if k[2] is not None}
        want_articles.extend(new)
    wh = seeded(spark, folder)
    added = daily_load(read_table(spark, folder, "works"), wh, run_dir(spark, "landing"), day)
    got_authors = sorted(
        (tuple(r) for r in added.where("table_name = 'author'").select("given_name", "family_name", "orc_id", "organization").collect()),
        key=repr,
    )
    got_articles = sorted(
        (tuple(r) for r in added.where("table_name = 'articles'").select("title", "doi", "uri", "date_created").collect()),
        key=repr,
    )
    assert got_authors == sorted(want_authors, key=repr)
    assert got_articles == sorted(want_articles, key=repr)
    assert added.where(F.col("author_id").isNull() & (F.col("table_name") == "author")).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stream_ingest_matches_python(spark, data_dir, tables):
    from scriptorium.streaming.ingest import ingest_landed

    sf001 = f"{data_dir}/{tables}"
    files = bf.read_rows(f"{sf001}/landed_files.parquet")
    authors = {(a["given_name"], a["family_name"], a["orc_id"]) for a in bf.read_rows(f"{sf001}/author.parquet")}
    articles = {(a["title"], a["doi"], a["uri"]) for a in bf.read_rows(f"{sf001}/articles.parquet")}
    want_authors, want_articles = {}, {}
    for row in sorted(files, key=lambda r: (r["landed_at"], r["path"])):
        status, recs = bf.classify(row["body"])
        if status != "ok":
            continue
        recs = [r for r in recs if r.get("doi") is not None]
        for key, org in bf.staged(recs).items():
            if key not in authors and key not in want_authors:
                want_authors[key] = org
        best = {}
        for r in recs:
            c = bf.candidate(r)
            key = (c["title"], c["doi"], c["uri"])
            rank = tuple((c[d] is None, c[d] or "") for d in ("date_created", "date_deposited", "date_indexed"))
            if key not in best or rank < best[key][0]:
                best[key] = (rank, c)
        for key, (_, c) in best.items():
            if key not in articles and key not in want_articles:
                want_articles[key] = c["date_created"]
    source = run_dir(spark, "source")
    read_table(spark, sf001, "landed_files").write.parquet(source)
    wh = seeded(spark, sf001)
    base = run_dir(spark, "ingest")
    added = ingest_landed(spark, source, wh, f"{base}/ck", f"{base}/out")
    got_authors = {
        (r["given_name"], r["family_name"], r["orc_id"]): r["organization"]
        for r in added.where("table_name = 'author'").collect()
    }
    assert added.where("table_name = 'author'").count() == len(got_authors)
    assert got_authors == want_authors
    got_articles = {(r["title"], r["doi"], r["uri"]): r["date_created"] for r in added.where("table_name = 'articles'").collect()}
    assert added.where("table_name = 'articles'").count() == len(got_articles)
    assert got_articles == want_articles


def test_landing_reconciliation_matches_python(spark, sf001):
    from scriptorium import jobs

    works = bf.read_rows(f"{sf001}/works.parquet")
    expected = collections.defaultdict(set)
    for w in works:
        d = bf.iso_date((w["created"] or {}).get("date_time"))
        if w["type"] != "journal-article" or d is None or not (dt_first <= d <= dt_last):
            continue
        for s in ("Economics", "Information Technology", "Philosophy"):
            if bf.matches(w["container_title"], s):
                expected[(s.lower().replace(" ", "_"), d)].add(w["doi"])
    landed = collections.defaultdict(set)
    for row in bf.read_rows(f"{sf001}/landed_files.parquet"):
        status, recs = bf.classify(row["body"])
        if status == "ok" and dt_first <= row["ds"] <= dt_last:
            landed[(row["subject"], row["ds"])].update(r["doi"] for r in recs if r.get("doi") is not None)
    want = {}
    for key in set(expected) | set(landed):
        e, g = expected.get(key, set()), landed.get(key, set())
        want[key] = (len(e), len(g), len(e - g), len(g - e))
    got = {
        (r["subject"], r["ds"]): (r["n_expected"], r["n_landed"], r["n_missing"], r["n_unexpected"])
        for r in jobs.landing_reconciliation(spark, sf001).collect()
    }
    assert got == want





def test_landing_monitor_matches_python(spark, data_dir):
    from scriptorium.streaming.monitor import monitor_landing

    folder = f"{data_dir}/sf0.1"
    want = {}
    for row in bf.read_rows(f"{folder}/landed_files.parquet"):
        status, recs = bf.classify(row["body"])
        key = (row["subject"], row["ds"])
        n_files, n_bad, n_records, last, n_late = want.get(key, (0, 0, 0, None, 0))
        landed = row["landed_at"].astimezone(datetime.timezone.utc).replace(tzinfo=None)
        deadline = datetime.datetime.combine(row["ds"], datetime.time()) + datetime.timedelta(days=2)
        want[key] = (
            n_files + 1,
            n_bad + (status != "ok"),
            n_records + (len(recs) if status == "ok" else 0),
            landed if last is None or landed > last else last,
            n_late + (landed > deadline),
        )
    base = run_dir(spark, "monitor")
    status = monitor_landing(spark, folder, f"{base}/status", f"{base}/ck", glob="landed_files.parquet")
    got = {
        (r["subject"], r["ds"]): (r["n_files"], r["n_bad_files"], r["n_records"], r["last_landed_at"], r["n_late_files"])
        for r in status.collect()
    }
    assert got == want
