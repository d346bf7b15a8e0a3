"""Command line: run a job or a load with spark-submit or ``python -m scriptorium``.

Examples::

    spark-submit -m scriptorium job author_dedup /data/tables /out/authors
    spark-submit -m scriptorium daily /data/tables/works.parquet /warehouse /landing 2021-11-17
    spark-submit -m scriptorium backfill /data/tables/works.parquet /warehouse /landing 2021-11-17 2022-02-08 --strict
    spark-submit -m scriptorium resume /data/tables/works.parquet /warehouse /landing /logs/task_runs
    spark-submit -m scriptorium upsert /data/tables/works.parquet /warehouse 2021-11-17 2022-02-08
    spark-submit -m scriptorium stream "/data/landed_files/*.parquet" /warehouse /stream/checkpoint /stream/output
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from scriptorium import jobs
from scriptorium.plans.daily import backfill, daily_load, resume_daily_load
from scriptorium.plans.upsert import upsert_warehouse
from scriptorium.sources.warehouse import Warehouse
from scriptorium.streaming.ingest import ingest_landed


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scriptorium", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run a job over a folder of <table>.parquet files")
    job.add_argument("name", choices=job_names())
    job.add_argument("tables")
    job.add_argument("output", help="folder to write the result to as Parquet")
    helps = {
        "daily": "load one day",
        "backfill": "load a range of days",
        "resume": "load the batches that a run log shows as incomplete",
        "upsert": "update stored rows from the works of a range of days, and add missing ones",
        "stream": "load the landed files that arrived since the last run",
    }
    for command, text in helps.items():
        load = sub.add_parser(command, help=text)
        if command == "stream":
            load.add_argument("files", help="folder or path pattern of the landed-files table")
        else:
            load.add_argument("works", help="Parquet path of the source works")
        load.add_argument("warehouse", help="root folder of the warehouse tables")
        if command == "stream":
            load.add_argument("checkpoint", help="folder that keeps the stream's progress")
            load.add_argument("output", help="folder for added rows and refused files")
        elif command != "upsert":
            load.add_argument("landing", help="root folder of the landed JSON batches")
        if command == "resume":
            load.add_argument("run_log", help="Parquet path of the run log, to which finished batches are added")
            load.add_argument("--start", help="first day to look at")
            load.add_argument("--end", help="last day to look at")
        elif command != "stream":
            load.add_argument("start")
            if command != "daily":
                load.add_argument("end")
        if command in ("daily", "backfill"):
            load.add_argument("--strict", action="store_true")
            load.add_argument("--journal", help="shared folder that makes the load resumable after a failure")
        load.add_argument("--database", default="scholarly")
        load.add_argument("--report", help="folder to write the added or changed rows to as Parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"scriptorium-{args.command}").getOrCreate()
    if args.command == "job":
        getattr(jobs, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.output)
        return
    warehouse = Warehouse(spark, args.warehouse, database=args.database)
    works = None if args.command == "stream" else spark.read.parquet(args.works)
    if args.command == "stream":
        added = ingest_landed(spark, args.files, warehouse, args.checkpoint, args.output)
    elif args.command == "resume":
        warehouse.create()
        added = resume_daily_load(works, warehouse, args.landing, args.run_log, start=args.start, end=args.end)
    elif args.command == "upsert":
        warehouse.create()
        added = upsert_warehouse(works, warehouse, start=args.start, end=args.end)
    elif args.command == "daily":
        added = daily_load(works, warehouse, args.landing, args.start, strict=args.strict, journal=args.journal)
    else:
        added = backfill(
            works, warehouse, args.landing, args.start, args.end, strict=args.strict, journal=args.journal
        )
    if args.report:
        added.write.mode("overwrite").parquet(args.report)


if __name__ == "__main__":
    main()
