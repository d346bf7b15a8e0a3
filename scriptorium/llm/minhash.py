"""Near-duplicate texts by ProbMinHash signatures of weighted word shingles.

Every shingle arrives at random registers in a Poisson process whose rate is its
weight. A register keeps its first arrival, and a text is done when no later
arrival can come first. Two texts agree in a register with the probability that
equals their probability Jaccard similarity. Bands of registers give
candidates, which are verified on the whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm import words
from scriptorium.llm.components import components
from scriptorium.session import materialize, spread
from scriptorium.tables import read_table

#: Words of a shingle, and the least similarity of near-duplicates.
SHINGLE, SIMILAR = 5, 0.8

#: 26 bands of 5 registers miss one in 30,000 pairs with a similarity of 0.8.
BANDS, ROWS = 26, 5
REGISTERS = BANDS * ROWS

#: Ids that are broadcast at most (8 bytes each); above that, texts are joined by shuffling.
MOST_BROADCAST = 4_000_000


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different shingles of each text in ascending order, their weights, where each text's begin, and text keys.

    A shingle that occurs ``n`` times weighs ``1 + ln n``. A text of one to four
    words is one shingle. The 128-bit key is the same for equal word sequences.
    """
    data, offsets = words.text_bytes(texts)
    starts, ends, first = words.find_words(data, offsets)
    hashes, sizes = words.hash_words(data, starts, ends), np.diff(first)
    place = (np.arange(len(hashes)) - np.repeat(first[:-1], sizes)).astype(np.uint64)
    keys = np.stack([np.append(np.cumsum(words.mix(hashes ^ words.mix(place + np.uint64(s)))), 0) for s in (1, 2)])
    keys = np.where(first[1:] > 0, keys[:, first[1:] - 1], np.uint64(0)) - np.where(first[:-1] > 0, keys[:, first[:-1] - 1], np.uint64(0))
    runs = words.hash_runs(hashes, SHINGLE)
    short = {n: words.hash_runs(hashes, n) for n in range(1, SHINGLE)}
    each = []
    for at, n in zip(first, sizes):
        each.append(np.sort(runs[at : at + n - SHINGLE + 1]) if n >= SHINGLE else short[n][at : at + 1] if n else hashes[:0])
    bounds = np.cumsum([0, *map(len, each)])
    found = np.concatenate(each) if each else hashes[:0]
    new = np.ones(len(found), dtype=bool)
    new[1:] = found[1:] != found[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    at = np.flatnonzero(new)
    return found[at], 1 + np.log(np.diff(np.append(at, len(found)))), np.searchsorted(at, bounds), keys.T


def signatures(shingles: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The shingle that comes first in each register of each text (zero for texts without words)."""
    n = len(bounds) - 1
    times, winner = np.full(n * REGISTERS, np.inf), np.zeros(n * REGISTERS, np.uint64)
    text = np.repeat(np.arange(n), np.diff(bounds))
    clock, step = np.zeros(len(shingles)), 0
    while len(shingles):
        step += 1
        random = words.mix(shingles + np.uint64(step * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        clock = clock - np.log1p(-(random >> np.uint64(11)).astype(np.float64) * 2.0**-53) / weights
        register = text * REGISTERS + (words.mix(random) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(times, register, clock)
        first = times[register] == clock
        winner[register[first]] = shingles[first]
        going = clock < times.reshape(n, REGISTERS).max(1)[text]
        shingles, weights, text, clock = shingles[going], weights[going], text[going], clock[going]
    return winner.reshape(n, REGISTERS)


def probability_jaccard(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray) -> float:
    """Exact similarity of two weighted sets, given their ascending elements and weights.

    It is the sum over common elements i of 1 / sum_j max(x_j / x_i, y_j / y_i);
    with equal weights, the Jaccard similarity.
    """
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    x_common, y_common = x[i], y[j]
    only_x, only_y = x.sum() - x_common.sum(), y.sum() - y_common.sum()
    ratio = y_common / x_common
    order = np.argsort(ratio)
    x_common, y_common, ratio = x_common[order], y_common[order], ratio[order]
    up_to = np.searchsorted(ratio, ratio, side="right")
    low = only_x + np.cumsum(x_common)[up_to - 1]
    high = only_y + y_common.sum() - np.cumsum(y_common)[up_to - 1]
    return float((1 / (low / x_common + high / y_common)).sum())


def _sign(batches):
    for batch in batches:
        _, offsets = words.text_bytes(batch["text"])
        for a, b in words.slices(offsets):
            shingles, weights, bounds, keys = weighted_shingles(batch["text"][a:b])
            found = signatures(shingles, weights, bounds).reshape(b - a, BANDS, ROWS)
            bands = words.mix(np.arange(BANDS, dtype=np.uint64))[None, :]
            for k in range(ROWS):
                bands = words.mix(bands * np.uint64(0xD6E8FEB86659FD93) + found[:, :, k])
            bands = pa.array(bands.view(np.int64).ravel())
            filled = np.where(np.diff(bounds) > 0, BANDS, 0)
            lists = [bands[BANDS * i : BANDS * i + n] for i, n in enumerate(filled)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][a:b], pa.array([k.tobytes() if n else None for k, n in zip(keys, filled)], pa.binary()), pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(filled)).astype(np.int32)), pa.concat_arrays(lists) if lists else bands)],
                names=["doc_id", "key", "bands"],
            )


def _verify(pairs: DataFrame, docs: DataFrame, similar: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    pairs = materialize(pairs)
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    if pairs.count() <= MOST_BROADCAST // 2:
        ids = F.broadcast(ids)
    texts = materialize(docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")

    def compare(batches):
        for batch in batches:
            keep = []
            for at in range(0, len(batch), 200):
                a, x, i, _ = weighted_shingles(batch["text_a"][at : at + 200])
                b, y, j, _ = weighted_shingles(batch["text_b"][at : at + 200])
                keep += [probability_jaccard(a[p:q], x[p:q], b[r:s], y[r:s]) >= similar for p, q, r, s in zip(i, i[1:], j, j[1:])]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return materialize(both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, class_id (the smallest doc_id of its group) and kept.

    Texts are grouped if a chain of pairs with a similarity of ``similar`` or more
    joins them; equal word sequences are one text. Texts without words (NULL and
    empty ones) and rows without a doc_id are groups of their own. Rows that share
    a doc_id share its group. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    signed = materialize(docs.mapInArrow(_sign, "doc_id long, key binary, bands array<long>"))
    named = signed.where("doc_id is not null and key is not null")
    texts = materialize(named.groupBy("key").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")))
    buckets = texts.select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre != last")
    buckets = materialize(buckets.join(shared, "bucket").select("bucket", "id", "centre"))

    # First each text against one centre of its buckets, which joins nearly all groups.
    tried = buckets.where("id != centre").groupBy("id").agg(F.min("centre").alias("a")).select("a", F.col("id").alias("b"))
    links = _verify(tried, docs, similar)
    # Then, in buckets that still hold several groups, every pair of texts from different ones.
    groups = components(links)
    placed = buckets.join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("group"))
    mixed = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("bucket")
    left = materialize(placed.join(mixed, "bucket"))
    other = left.select("bucket", F.col("id").alias("b"), F.col("group").alias("other"))
    rest = left.withColumnRenamed("id", "a").join(other, "bucket").where("a < b and group != other").select("a", "b").distinct()
    links = links.union(_verify(rest.join(tried, ["a", "b"], "left_anti"), docs, similar))

    # Copies hang on the text's smallest doc_id.
    copies = named.join(texts.select("key", "id"), "key").where("doc_id != id").select(F.col("id").alias("a"), F.col("doc_id").alias("b"))
    groups = components(links.union(copies))
    return signed.select("doc_id").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class_id"), F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicates(spread(read_table(spark, tables, "documents")))
