"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

The codebooks are fitted by rounds of assignment and averaging in whole numbers. Most
parts keep their entry from round to round, and bounds tell which ones surely do: all
codebooks so far are kept, and each bound carries the round in which it was measured.
An entry can have come nearer or gone away by no more than the distance between its
places then and now, which is less than all its steps added up. Only parts whose bounds
leave a doubt are compared with their entries again, exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.operators.joins import maybe_broadcast
from scriptorium.session import remove_folder, run_dir, spread
from scriptorium.tables import read_table

PARTS, ENTRIES, ROUNDS = 8, 16, 6

#: A component x becomes floor(SCALE * x).
SCALE = 4096

#: Largest component of the whole-number vectors; all squared distances then fit into 63 bits.
LARGEST = 2**28

#: Bounds are square roots of whole numbers; this much more than covers their rounding.
SLACK = 1e-9

STATE = "codes binary, own binary, others binary, own_at binary, others_at binary"


def whole_vectors(table: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(vec_id, whole) and the columns ``keep``; ``whole`` holds floor(4096 * x) as 32-bit integers.

    Rows whose vector is NULL, empty, or holds a NULL or non-finite component are left
    out. A component of 65,536 or more fails the job, since its error could overflow.
    """
    parts = F.col("embedding").cast("array<double>")
    usable = (F.size(parts) > 0) & ~F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.select("vec_id", *keep, parts.alias("whole")).where(usable)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["whole"]
            values = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False))
            if np.abs(values).max(initial=0) > LARGEST:
                raise ValueError("a vector component is too large for exact codes")
            data, ends = values.astype("<i4"), np.cumsum([0, *lists.value_lengths().to_pylist()])
            whole = pa.array([data[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], whole], names=batch.schema.names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(convert, f"{schema}, whole binary")


def _numbers(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), PARTS, -1)


class Books:
    """All codebooks so far, each of (part, entry, position), and how far entries moved between them."""

    def __init__(self, history: list[np.ndarray]):
        self.now, self.round = history[-1], len(history) - 1
        moved = np.stack([np.sqrt(((self.now - past).astype(np.float64) ** 2).sum(2)) for past in history])
        self.moved = moved
        # For each entry, the farthest that any other entry of its part moved.
        other = np.broadcast_to(moved[:, :, None, :], (*moved.shape, moved.shape[2])).copy()
        other[:, :, np.arange(moved.shape[2]), np.arange(moved.shape[2])] = 0
        self.others_moved = other.max(3)

    def assign(self, whole: np.ndarray, codes: np.ndarray, own: np.ndarray, others: np.ndarray, own_at: np.ndarray, others_at: np.ndarray) -> int:
        """Bring the codes up to date in place; returns how many parts were compared with all entries.

        ``own`` is the distance to a part's entry and ``others`` the least distance to any
        other one, measured in rounds ``own_at`` and ``others_at``.
        """
        part = np.broadcast_to(np.arange(PARTS), codes.shape)
        least = others - self.others_moved[others_at, part, codes]
        most = own + self.moved[own_at, part, codes]
        safe = lambda a, b: a * (1 + SLACK) + SLACK < b * (1 - SLACK) - SLACK
        row, at = np.nonzero(~safe(most, least))
        # A fresh distance to the own entry settles some of the doubts.
        own[row, at] = np.sqrt(((whole[row, at] - self.now[at, codes[row, at]]) ** 2).sum(1))
        own_at[row, at] = self.round
        doubt = ~safe(own[row, at], least[row, at])
        row, at = row[doubt], at[doubt]
        for p in range(PARTS):
            rows = row[at == p]
            apart = ((whole[rows, p][:, None, :] - self.now[p]) ** 2).sum(2)
            best = apart.argmin(1)  # of equal ones the first
            codes[rows, p], own[rows, p] = best, np.sqrt(apart[np.arange(len(rows)), best])
            apart[np.arange(len(rows)), best] = np.iinfo(np.int64).max
            others[rows, p] = np.sqrt(apart.min(1))
        others_at[row, at] = self.round
        return len(row)


def _assigned(rows: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``rows`` with new codes and bounds, and one row more for each task, which holds only ``sums``.

    ``sums`` adds up the parts of each entry, position by position, and counts them.
    """
    shared = rows.sparkSession.sparkContext.broadcast(history)
    names = [f.split()[0] for f in STATE.split(", ")]
    kinds = ["u1", "<f8", "<f8", "u1", "u1"]
    first = "codes" not in rows.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = Books(shared.value)
        entries, width = books.now.shape[1:]
        sums, schema = np.zeros((PARTS, entries, width + 1), np.int64), None
        for batch in batches:
            schema = batch.schema
            if not len(batch):
                continue
            whole = _numbers(batch["whole"], "<i4").astype(np.int64)
            if first:  # nothing is known, so every part is in doubt
                state = [np.zeros(whole.shape[:2], k) for k in kinds]
            else:
                state = [_numbers(batch[n], k)[:, :, 0].copy() for n, k in zip(names, kinds)]
            books.assign(whole, *state)
            for p in range(PARTS):
                np.add.at(sums[p], state[0][:, p], np.c_[whole[:, p], np.ones(len(whole), np.int64)])
            plain = [batch[n] for n in schema.names if n not in names]
            packed = [pa.array([r.tobytes() for r in s], pa.binary()) for s in state]
            yield pa.RecordBatch.from_arrays([*plain, *packed, pa.nulls(len(batch), pa.list_(pa.int64()))], names=[*[n for n in schema.names if n not in names], *names, "sums"])
        if schema:
            kept = [f for f in schema if f.name not in names]
            empty = [pa.nulls(1, f.type) for f in kept] + [pa.nulls(1, pa.binary())] * len(names)
            yield pa.RecordBatch.from_arrays([*empty, pa.array([sums.ravel()], pa.list_(pa.int64()))], names=[*[f.name for f in kept], *names, "sums"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name not in names)
    return rows.mapInArrow(assign, f"{kept}, {STATE}, sums array<bigint>")


def fit_codes(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all rows of ``vectors`` (vec_id, whole, ...) and the codebooks they refer to.

    The codebooks start as the parts of the 16 rows with the smallest ``vec_id`` (equal
    ones by vector, NULL last), or of all rows if there are fewer. Vectors need one common
    length that is a multiple of eight. The result has the columns of ``vectors``, ``codes``
    (one byte for each part) and ``error``, the sum of the parts' squared distances.
    Each round's table lies in the shared folder until the next one is written.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "codes")
    columns = vectors.columns
    vectors.write.parquet(f"{folder}/0")
    rows = spark.read.parquet(f"{folder}/0")
    seeds = rows.orderBy(F.asc_nulls_last("vec_id"), "whole").select("whole").limit(ENTRIES).collect()
    if not seeds:
        return rows.withColumn("codes", F.lit(None).cast("binary")).withColumn("error", F.lit(None).cast("long")), np.zeros((PARTS, 0, 0), np.int64)
    start = np.stack([np.frombuffer(r.whole, "<i4").reshape(PARTS, -1) for r in seeds], axis=1)
    history = [start.astype(np.int64)]
    for step in range(1, ROUNDS + 2):
        _assigned(rows, history).write.parquet(f"{folder}/{step}")
        remove_folder(spark, f"{folder}/{step - 1}")
        written = spark.read.parquet(f"{folder}/{step}")
        rows = written.where("sums IS NULL").drop("sums")
        if step <= ROUNDS:
            history.append(_averaged(written, history[-1]))
    return rows.select(*columns, "codes", _error(history[-1])("whole", "codes").alias("error")), history[-1]


def _averaged(written: DataFrame, book: np.ndarray) -> np.ndarray:
    """The next codebook: the floored mean of each entry's parts; unused entries stay."""
    added = written.where("sums IS NOT NULL").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total"))
    parts, entries, width = book.shape
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for r in added.collect():  # as many rows as the codebook has numbers
        sums[r.pos] = r.total
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), book)


def _error(book: np.ndarray):
    @F.pandas_udf("long")
    def error(whole, codes):
        import pandas as pd

        if not len(whole):
            return pd.Series([], dtype="int64")
        parts = _numbers(pa.array(whole, pa.binary()), "<i4").astype(np.int64)
        chosen = book[np.arange(PARTS), _numbers(pa.array(codes, pa.binary()), "u1")[:, :, 0]]
        return pd.Series(((parts - chosen) ** 2).sum((1, 2)))

    return error


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """The code and error of every embedding, with the error of all embeddings of its label."""
    vectors = whole_vectors(spread(read_table(spark, tables, "embeddings")), keep=("label",))
    coded, book = fit_codes(vectors)
    numbers = ",".join(map(str, book.ravel().tolist()))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    labels, _ = maybe_broadcast(labels)
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    )
