"""Embeddings as rows of double-precision bytes, and their nearest pivots."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pivots at most: with 1,000 dimensions they take 32 MB.
MOST_PIVOTS = 4096


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, vector) of rows that can be compared: no NULL, non-finite or all-zero vectors.

    ``vector`` holds the components as little-endian doubles. Components are NULL-checked one by one.
    """
    parts = F.col("embedding").cast("array<double>")
    finite = ~F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = table.select("vec_id", parts.alias("parts")).where(finite & F.exists("parts", lambda x: x != 0) & F.col("vec_id").isNotNull())

    def to_bytes(batches):
        for batch in batches:
            lists = batch["parts"]
            data, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *lists.value_lengths().to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array([data[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], names=["vec_id", "vector"])

    return usable.mapInArrow(to_bytes, "vec_id long, vector binary")


def matrix(column) -> np.ndarray:
    """Rows of doubles from a column of bytes; all have the same length."""
    rows = column.to_pylist() if hasattr(column, "to_pylist") else list(column)
    return np.frombuffer(b"".join(rows), "<f8").reshape(len(rows), -1) if rows else np.zeros((0, 1))


def choose_pivots(vectors: DataFrame, n: int) -> np.ndarray:
    """At most ``n`` different vectors: a random sample, thinned where it is dense.

    Vectors are taken in random order if they are at least half as far from those taken
    before as the farthest one is. When none is left, the farthest distance is measured anew.
    So a group of near copies gives few pivots as long as the sample holds others.
    """
    n = min(n, MOST_PIVOTS)
    different = vectors.select("vector").distinct()
    sample = matrix(different.orderBy(F.xxhash64("vector"), "vector").limit(4 * n).toArrow()["vector"])
    if not len(sample):
        return sample
    squares = lambda i: ((sample - sample[i]) ** 2).sum(1)
    chosen, apart = [0], squares(0)
    least = apart.max() / 4
    while len(chosen) < n and apart.max() > 0:
        far = np.flatnonzero(apart > least)
        if len(far):
            chosen.append(far[0])
            apart = np.minimum(apart, squares(far[0]))
        else:
            least = apart.max() / 4
    return sample[chosen]


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of ``a`` and ``b``, by one matrix product; good for ranking, not for exact values."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)
