import uuid

from pyspark.sql import functions as F

from scriptorium.plans.daily import load_audit
from scriptorium.plans.extract import extract_works
from scriptorium.schemas import FIRST_DAY
from scriptorium.session import run_dir
from scriptorium.sources.warehouse import Warehouse
from scriptorium.tables import read_table


def test_audit_counts_every_run(spark, sf001):
    works = read_table(spark, sf001, "works")
    warehouse = Warehouse(spark, run_dir(spark, "warehouse"), database=f"audit_{uuid.uuid4().hex[:8]}")
    rows = load_audit(works, warehouse, run_dir(spark, "landing"), FIRST_DAY, "2021-11-18").collect()
    assert len(rows) == 2 * 3
    seen = extract_works(works, start=FIRST_DAY, end="2021-11-18").groupBy("subject", "ds").agg(F.count("*").alias("n")).collect()
    assert {(r["subject"], r["ds"]): r["n_candidates"] for r in rows if r["n_candidates"]} == {(r["subject"], r["ds"]): r["n"] for r in seen}
    assert all(r["n_authors_added"] <= r["n_staged"] and r["n_articles_added"] <= r["n_candidates"] for r in rows)
    assert sum(r["n_articles_added"] for r in rows) == warehouse.table("articles").count() > 0
    assert sum(r["n_authors_added"] for r in rows) == warehouse.table("author").count() > 0
