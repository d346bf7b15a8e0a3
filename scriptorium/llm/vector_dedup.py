"""Near-duplicate embeddings: all pairs of vectors with a high cosine, and their groups.

Vectors are dealt to shards, each to its nearest pivot. A vector is compared with
every shard that can hold a link of it by the distances of the pivots, so no link is
missed. Vectors close around a pivot all link with each other and are counted
without comparing them. Cosines near the limit are verified in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm.components import components
from scriptorium.llm.vectors import choose_pivots, matrix, squared_distances, usable_vectors
from scriptorium.session import materialize, spread
from scriptorium.tables import read_table

#: Vectors for each pivot, on average.
PER_SHARD = 800

#: Vectors of a shard and searching vectors that meet in one group, on average; larger shards are split.
NODES, SEARCHERS = 2_000, 2_000

#: Large tables have larger shards and groups, as each vector is sent to many: up to so many bytes of vectors.
GROUP_BYTES = 1 << 24


def link_vectors(table: DataFrame, least: float = 0.95) -> DataFrame:
    """Per row of ``table`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    Two vectors are linked if their cosine is ``least`` or more. Vectors that are
    NULL, zero or hold NULL or non-finite components link with nothing. Equal
    vectors are compared once and counted with all their copies. Rows that share a vec_id share one
    result: repeats count as links, and of several components they belong to the smallest.
    Other columns are ignored.
    """
    spark = table.sparkSession
    usable = materialize(usable_vectors(table))
    different = materialize(usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    n, width = different.agg(F.count("*"), F.max(F.length("vector"))).first()
    larger = min(n // 8, GROUP_BYTES // width) if n else 0
    pivots = spark.sparkContext.broadcast(_unit(choose_pivots(different, -(-n // max(PER_SHARD, larger)))) if n else np.zeros((0, 1)))

    def route(batches):
        for batch in batches:
            if len(batch):
                home, core, visits = _route(_unit(matrix(batch["vector"])), pivots.value, least)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(home.astype(np.int32)), pa.array(core), pa.array([np.flatnonzero(v).astype(np.int32) for v in visits], pa.list_(pa.int32()))],
                    names=["vector", "id", "copies", "home", "core", "visits"],
                )

    routed = materialize(different.mapInArrow(route, "vector binary, id long, copies long, home int, core boolean, visits array<int>"))
    members = routed.withColumn("shard", F.col("home"))
    searchers = routed.withColumn("shard", F.explode("visits"))
    # One row for each shard.
    sizes = members.groupBy("shard").agg(F.ceil(F.count("*") / max(NODES, larger)).cast("int").alias("parts"))
    sets = searchers.groupBy("shard").agg(F.ceil(F.count("*") / max(SEARCHERS, larger)).cast("int").alias("sets"))
    split = F.broadcast(materialize(sizes.join(sets, "shard")))
    part, which = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), F.pmod(F.xxhash64("id"), F.col("sets")).cast("int")
    every = lambda c: F.explode(F.sequence(F.lit(0), F.col(c) - 1))
    columns = ["shard", "part", "which", "asks", "id", "vector", "copies", "home", "core"]
    nodes = members.join(split, "shard").withColumn("part", part).withColumn("which", every("sets")).withColumn("asks", F.lit(False))
    asking = searchers.join(split, "shard").withColumn("which", which).withColumn("part", every("parts")).withColumn("asks", F.lit(True))
    compared = (
        nodes.select(*columns).union(asking.select(*columns)).groupBy("shard", "part", "which")
        .applyInPandas(lambda rows: _compare(rows, least), "id long, links long, linked long")
    )
    cores = routed.where("core").groupBy("home").agg(F.sum("copies").alias("all"), F.min("id").alias("linked"))  # one row for each shard
    close = routed.where("core").join(F.broadcast(cores), "home").select("id", (F.col("all") - F.col("copies")).alias("links"), "linked")
    found = materialize(compared.union(close))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("linked").alias("b")))
    per_vector = different.join(links, "id", "left").join(groups, "id", "left").select("vector", "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = usable.join(per_vector, "vector").groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return table.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"), F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept")
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # first, so that squares stay in range
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _route(vectors: np.ndarray, pivots: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest pivot of each unit vector, whether it is in the core around it, and the shards to compare it with.

    Linked vectors u and v are at most r = sqrt(2 - 2 least) apart. If v is nearest to
    pivot q, then v (p - q) <= 0 and so u (p - q) <= r |p - q| for every pivot p. Shards
    where this fails for u's own pivot p hold no link of u. Of two shards, the vectors of
    the first visit the second. A core reaches half the angle of a link, so all in it are linked.
    """
    cosines, rows = vectors @ pivots.T, np.arange(len(vectors))
    home = cosines.argmax(1)
    best = cosines[rows, home]
    core = best >= np.sqrt((1 + least) / 2) + 1e-9
    apart = np.sqrt(squared_distances(pivots, pivots) * (2 - 2 * least))
    visits = (best[:, None] - cosines <= apart[home] + 1e-7) & (np.arange(len(pivots)) > home[:, None])
    visits[rows, home] = ~core
    return home, core, visits


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label``, the smallest place that each place is connected with, after adding links between ``a`` and ``b``."""
    while True:
        a, b = label[a], label[b]
        new = a != b
        a, b = a[new], b[new]
        if not len(a):
            return label
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def _compare(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between searching vectors and vectors at home here; ``linked`` connects all ends of links."""
    asks = rows["asks"].to_numpy(dtype=bool)
    nodes, asking = rows[~asks], rows[asks]
    if not len(nodes) or not len(asking):
        return pd.DataFrame({"id": [], "links": [], "linked": []})
    ids, places = np.unique(rows["id"].to_numpy(), return_inverse=True)
    here, there = places[~asks], places[asks]
    exact, questions = _unit(matrix(nodes["vector"])), _unit(matrix(asking["vector"]))
    quick = exact.astype(np.float32).T
    slack = 1.2e-7 * (exact.shape[1] + 2)  # bounds the error of single precision
    # Vectors at home here that are not in the core search their own shard too, and count their links then.
    visiting, core = (asking["home"] != asking["shard"]).to_numpy(), nodes["core"].to_numpy(dtype=bool)
    copies, more = nodes["copies"].to_numpy(), asking["copies"].to_numpy()
    links, label = np.zeros(len(ids)), np.arange(len(ids))
    step = max(1, 2_000_000 // len(nodes))
    for a in range(0, len(asking), step):
        cosines = (questions[a : a + step].astype(np.float32) @ quick).ravel()
        near = np.flatnonzero(cosines >= least - slack)
        q, v = near // len(nodes) + a, near % len(nodes)
        sure = cosines[near] >= least + slack
        unsure = np.flatnonzero(~sure)
        for some in np.array_split(unsure, len(unsure) // 50_000 + 1):
            sure[some] = np.einsum("pd,pd->p", questions[q[some]], exact[v[some]]) >= least
        sure &= there[q] != here[v]
        q, v = q[sure], v[sure]
        links += np.bincount(there[q], copies[v], minlength=len(ids))
        back = visiting[q] | core[v]
        links += np.bincount(here[v[back]], more[q[back]], minlength=len(ids))
        label = _merge(label, there[q], here[v])
    some = (links > 0) | (label != np.arange(len(ids)))
    return pd.DataFrame({"id": ids, "links": links.astype(np.int64), "linked": ids[label]})[some]


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return link_vectors(spread(read_table(spark, tables, "embeddings")))
