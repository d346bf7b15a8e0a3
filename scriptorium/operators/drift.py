"""Which fields and types landed records carry, and since when.

The source can add fields or change their types without notice, and a changed type makes
a load refuse the whole file. This lists everything that records hold, declared or not.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.sources.landed import parse_bodies

JSON_SPACE = " \t\n\x0b\f\r"

TYPE_NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}


def field_types(record: dict) -> set[tuple[str, str]]:
    """Every (path, JSON type) inside a record; a path ends in ``[]`` for each list level entered."""
    found, open_values = set(), [("", record)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inside = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        else:
            inside = [(f"{path}[]", v) for v in value]
        found.update((at, TYPE_NAMES[type(v)]) for at, v in inside)
        open_values += [(at, v) for at, v in inside if isinstance(v, (dict, list))]
    return found


def body_records(body: str) -> list[dict]:
    """The records of a valid body: one JSON array, or JSON Lines."""
    # Whole numbers can have more digits than Python converts, and only their type matters here.
    read = lambda text: json.loads(text, parse_int=lambda digits: 0)
    body = body.strip(JSON_SPACE)
    return read(body) if body.startswith("[") else [read(line) for line in body.split("\n") if line.strip(JSON_SPACE)]


def _count_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for body, ds in zip(batch["body"], batch["ds"]):
            if not body.is_valid:
                continue
            counts = Counter(pair for record in body_records(body.as_py()) for pair in field_types(record))
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in counts], pa.string()), pa.array([t for _, t in counts], pa.string()),
                 pa.array(counts.values(), pa.int64()), pa.array([ds.as_py()] * len(counts), pa.date32())],
                names=["path", "json_type", "n", "ds"],
            )


def schema_drift(files: DataFrame) -> DataFrame:
    """One row per path and JSON type in the records of landed files (body, ds).

    ``n_records`` and ``n_files`` count the records and files with such a value, and
    ``first_ds`` and ``last_ds`` are the ends of these files' days. Files that are not valid
    JSON are left out; those with a wrong type count. Each file is counted where it is read,
    so only its different paths are shuffled.
    """
    # A filter on the parse result would be pushed below the parse and repeat it for every use, in the scan's few tasks.
    valid = F.when(F.col("n_records").isNotNull(), F.col("body")).alias("body")
    counted = parse_bodies(files).select(valid, "ds").mapInArrow(_count_types, "path string, json_type string, n long, ds date")
    return counted.groupBy("path", "json_type").agg(
        F.sum("n").alias("n_records"), F.count("*").alias("n_files"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")
    )
