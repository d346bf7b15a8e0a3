"""Approximate nearest neighbours by permutations of pivots.

Every vector is described by the order of all pivots by distance, and posted in
the inverted files of its nearest ones. A query reads the files of its own nearest
pivots, ranks what is posted there by the footrule distance of the pivot orders,
and compares the best candidates by their exact distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptorium.llm.vectors import choose_pivots, matrix, squared_distances, usable_vectors
from scriptorium.session import materialize, spread
from scriptorium.tables import read_table

#: Pivots; files that a vector is posted in; files that a query reads.
PIVOTS, POSTED, FILES = 128, 3, 48

#: Candidates of a file that are compared exactly: this share, and this many at least.
SHARE, COMPARED = 0.1, 200

#: Postings and queries that meet in one group; larger files are split, and each part sees all its queries.
POSTINGS, QUERIES = 10_000, 2_000


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest found for each query: query_id, rank, vec_id, score (Euclidean distance).

    Both inputs have (vec_id, vector), as ``usable_vectors`` gives them, with one
    row for each vec_id. A query never finds its own vec_id. Ties go to the smaller
    vec_id. All vectors are indexed; only the pivots are a sample.
    """
    spark = vectors.sparkSession
    pivots = spark.sparkContext.broadcast(choose_pivots(vectors, PIVOTS))

    def describe(batches):
        for batch in batches:
            if len(batch):
                apart = squared_distances(matrix(batch["vector"]), pivots.value)
                order = np.argsort(apart, axis=1, kind="stable")
                place = np.argsort(order, axis=1).astype(np.int16)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([p.tobytes() for p in place], pa.binary()), pa.array(list(order[:, :FILES].astype(np.int32)), pa.list_(pa.int32()))],
                    names=["vec_id", "vector", "places", "nearest"],
                )

    described = "vec_id long, vector binary, places binary, nearest array<int>"
    posted = vectors.mapInArrow(describe, described).withColumn("pivot", F.explode(F.slice("nearest", 1, POSTED)))
    asked = queries.mapInArrow(describe, described).withColumn("pivot", F.explode("nearest"))
    # One row for each pivot: into how many parts its postings and queries are split.
    sizes = posted.groupBy("pivot").agg(F.ceil(F.count("*") / POSTINGS).cast("int").alias("parts"))
    sets = asked.groupBy("pivot").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("sets"))
    split = F.broadcast(materialize(sizes.join(sets, "pivot")))
    part, which = F.pmod(F.xxhash64("vec_id"), F.col("parts")), F.pmod(F.xxhash64("vec_id"), F.col("sets"))
    every = lambda c: F.explode(F.sequence(F.lit(0), F.col(c) - 1))
    columns = ["pivot", "part", "which", "asks", "vec_id", "vector", "places"]
    entries = posted.join(split, "pivot").withColumn("part", part.cast("int")).withColumn("which", every("sets")).withColumn("asks", F.lit(False))
    questions = asked.join(split, "pivot").withColumn("which", which.cast("int")).withColumn("part", every("parts")).withColumn("asks", F.lit(True))
    found = (
        entries.select(*columns)
        .union(questions.select(*columns))
        .groupBy("pivot", "part", "which")
        .applyInPandas(lambda rows: _compare(rows, k), "query_id long, vec_id long, score double")
        .distinct()  # a vector can be posted in several of the files that a query reads
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _places(rows: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(rows["places"]), np.int16).reshape(len(rows), -1)


def _compare(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    asks = rows["asks"].to_numpy()
    entries, questions = rows[~asks].sort_values("vec_id"), rows[asks]
    out = []
    if len(entries) and len(questions):
        places, vectors, ids = _places(entries), matrix(entries["vector"]), entries["vec_id"].to_numpy()
        most = max(COMPARED, int(SHARE * len(entries)), k) + 1
        for query, vector, place in zip(questions["vec_id"], matrix(questions["vector"]), _places(questions)):
            footrule = np.abs(places - place).sum(1, dtype=np.int32)
            best = np.argsort(footrule, kind="stable")[:most]  # equal ones by vec_id
            best = best[ids[best] != query]
            score = np.sqrt(((vectors[best] - vector) ** 2).sum(1))
            near = np.lexsort((ids[best], score))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best][near], "score": score[near]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    vectors = materialize(usable_vectors(spread(read_table(spark, tables, "embeddings"))))
    return search(vectors, vectors.where("vec_id % 100 = 0"))
