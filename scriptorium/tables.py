"""Reading the named source and warehouse tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_pattern(folder: str, name: str) -> str:
    """A path pattern for streaming the table, be it one file or a folder of part files.

    A stream's source must be a folder or a pattern; the last letter in brackets
    makes the plain path a pattern that matches nothing else.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"
