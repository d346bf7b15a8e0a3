"""The command line writes a job's result as Parquet."""

from scriptorium import jobs
from scriptorium.__main__ import job_names, main
from scriptorium.session import run_dir
from scriptorium.tables import read_table, table_pattern


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "author_dedup" in names and "validate_landed_files" in names
    assert "first_staged_run" not in names


def test_job_command_writes_the_result(spark, sf0001):
    out = run_dir(spark, "cli")
    main(["job", "author_dedup", sf0001, out])
    written = sorted(map(tuple, spark.read.parquet(out).collect()), key=repr)
    direct = sorted(map(tuple, jobs.author_dedup(spark, sf0001).collect()), key=repr)
    assert written == direct and written


def test_load_commands(spark, sf001, sf0001):
    base, works = run_dir(spark, "cli"), f"{sf0001}/works.parquet"
    read_table(spark, sf0001, "task_runs").write.parquet(f"{base}/log")
    count = lambda name: spark.read.parquet(f"{base}/{name}").count()
    for n in (1, 2):
        main(["resume", works, f"{base}/a", f"{base}/landing", f"{base}/log", "--database", "cli_a", "--report", f"{base}/resume{n}"])
        main(["stream", table_pattern(sf001, "landed_files"), f"{base}/b", f"{base}/state", f"{base}/out", "--database", "cli_b", "--report", f"{base}/stream{n}"])
        main(["upsert", works, f"{base}/a", "2021-11-17", "2022-02-08", "--database", "cli_a", "--report", f"{base}/upsert{n}"])
    assert count("resume1") and not count("resume2")
    assert count("stream1") == count("stream2") > 0
    assert count("upsert1") and not count("upsert2")
