"""Plan checks: jobs stay in the JVM (no Python UDF) and batch reads prune folders."""

import inspect

import pytest

from scriptorium import jobs

READ_ONLY_JOBS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "scriptorium.jobs"
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    and name not in {"extract_works", "landing_sink", "validate_landed_files", "stage_authors",
                     "staging_overwrite", "fact_append", "landing_monitor_stream"}
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_udf_in_plan(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan, name


def test_batch_read_prunes_partitions(spark, sf0001):
    from scriptorium.plans.extract import extract_works
    from scriptorium.session import run_dir
    from scriptorium.sources.landing import land_works, read_batch
    from scriptorium.tables import read_table

    root = run_dir(spark, "landing")
    land_works(extract_works(read_table(spark, sf0001, "works")), root)
    batch = read_batch(spark, root, "economics", "2021-11-20")
    plan = batch._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(subject" in plan
    assert "PartitionFilters: []" not in plan
    rows = batch.select("subject", "ds").distinct().collect()
    assert [(r["subject"], str(r["ds"])) for r in rows] in ([], [("economics", "2021-11-20")])
