"""Records of added rows, written before any table is touched, that make loads resumable.

A warehouse lists its journals under ``journals/``, each with the folder of its
rows and, once all of them are in the tables, a ``done`` mark. Every load first
finishes the journals that lack this mark, so keys that an interrupted load gave
out are in the tables before new ones are given.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from scriptorium.plans.load import split_additions
from scriptorium.session import list_folder, path_exists
from scriptorium.sources.warehouse import Warehouse


def _entry(warehouse: Warehouse, folder: str) -> str:
    return f"{warehouse.root}/journals/{hashlib.sha256(folder.encode()).hexdigest()[:24]}"


def _mark(warehouse: Warehouse, path: str, folder: str, batches: str) -> None:
    warehouse.spark.createDataFrame([(folder, batches)], "folder string, batches string").coalesce(1).write.mode("overwrite").parquet(path)


def written(warehouse: Warehouse, folder: str, batches: str) -> bool:
    """Whether the journal in ``folder`` is complete; raises if it belongs to other batches."""
    entry = f"{_entry(warehouse, folder)}/begun"
    if path_exists(warehouse.spark, f"{entry}/_SUCCESS"):
        held = warehouse.spark.read.parquet(entry).first()["batches"]
        if held != batches:
            raise ValueError(f"the journal {folder} belongs to other batches: {held}")
        return path_exists(warehouse.spark, f"{folder}/_SUCCESS")
    if path_exists(warehouse.spark, f"{folder}/_SUCCESS"):
        raise ValueError(f"the folder {folder} is not a journal of this warehouse")
    return False


def record(warehouse: Warehouse, folder: str, batches: str, added: DataFrame) -> None:
    """Write the rows that a load is about to add."""
    _mark(warehouse, f"{_entry(warehouse, folder)}/begun", folder, batches)
    added.write.mode("overwrite").parquet(folder)


def finish(warehouse: Warehouse) -> None:
    """Append what complete journals without a ``done`` mark hold and the tables lack, then mark them.

    Interrupted replacements of whole tables come first: no load began after them.
    """
    spark = warehouse.spark
    warehouse.finish_replacements()
    for entry in list_folder(spark, f"{warehouse.root}/journals"):
        if path_exists(spark, f"{entry}/done/_SUCCESS") or not path_exists(spark, f"{entry}/begun/_SUCCESS"):
            continue
        folder, batches = spark.read.parquet(f"{entry}/begun").first()
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            continue  # stopped before its rows were complete, so no table was touched
        authors, articles = split_additions(spark.read.parquet(folder))
        for table, key, rows in (("author", "author_id", authors), ("articles", "article_id", articles)):
            warehouse.append(table, rows.join(warehouse.table(table).select(key), key, "left_anti"))
        _mark(warehouse, f"{entry}/done", folder, batches)
