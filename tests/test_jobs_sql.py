"""Every job with check SQL returns the same rows as DuckDB over the same tables."""

import pytest

from scriptorium import jobs
from scriptorium.sql import oracle_queries
from tests.compare import duck, same_multiset, spark_rows, sql_rows

ORDERED = {"preview"}
LIBRARY_JOBS = sorted(name for name in oracle_queries() if hasattr(jobs, name))


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_job_matches_sql(spark, sf001, con, name):
    cols, got = spark_rows(getattr(jobs, name)(spark, sf001))
    want_cols, want = sql_rows(con, oracle_queries()[name])
    assert cols == want_cols
    if name in ORDERED:
        assert got == want
    else:
        assert same_multiset(got, want)


def test_odd_tables_match_sql(spark, data_dir):
    """Nulls, repeated rows and repeated keys: the core author and article jobs still agree."""
    folder = data_dir.rstrip("/") + "/odd"
    c = duck(folder)
    for name in ("author_dedup", "article_project", "author_flatten", "check_unique", "subject_overlap", "failed_batches"):
        _, got = spark_rows(getattr(jobs, name)(spark, folder))
        _, want = sql_rows(c, oracle_queries()[name])
        assert same_multiset(got, want), name
