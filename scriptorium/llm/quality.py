"""Text quality by a vote of the most similar labelled documents.

Documents become vectors in a latent semantic space: hashed counts of words and
word edges, weighted and projected on the leading singular vectors of a
labelled sample. The labelled vectors are broadcast, every document is compared
with all of them, and its nearest ones vote with their cosine as weight.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm import words
from scriptorium.llm.labelled import in_fold, sample_labelled
from scriptorium.session import spread
from scriptorium.tables import read_table

#: Hashed terms, latent dimensions, neighbours that vote.
TERMS, DIMENSIONS, NEIGHBOURS = 4096, 48, 15

#: Labelled documents of each class at most; bounds the model to under 2 MB.
PER_CLASS = 2500


def count_terms(texts: pa.Array) -> np.ndarray:
    """Counts of hashed terms, one row per text: words, their first and last bytes, and repeats of the word before."""
    data, offsets = words.text_bytes(texts)
    out = np.zeros((len(texts), TERMS), dtype=np.float32)
    for a, b in words.slices(offsets):
        part = data[offsets[a] : offsets[b]]
        starts, ends, first = words.find_words(part, offsets[a : b + 1] - offsets[a])
        if not len(starts):
            continue
        row = np.repeat(np.arange(b - a), np.diff(first)) * TERMS
        hashes = words.hash_words(part, starts, ends)
        last, head = part[ends - 1].astype(np.int64), part[starts].astype(np.int64)
        tail = part[np.maximum(ends - 2, starts)].astype(np.int64) * 256 + last
        again = np.zeros(len(starts), dtype=bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
        half = TERMS // 2
        terms = [
            (hashes % np.uint64(half)).astype(np.int64),
            half + (tail * 40_503 + 7) % 65_521 % (half // 2),
            half + half // 2 + (head * 40_503 + 11) % 65_521 % (half // 2 - 1),
            np.full(int(again.sum()), TERMS - 1),
        ]
        places = np.concatenate([row + terms[0], row + terms[1], row + terms[2], row[again] + terms[3]])
        out[a:b] = np.bincount(places, minlength=(b - a) * TERMS).reshape(b - a, TERMS)
    return out


class Voters:
    """The fitted space and the labelled vectors in it."""

    def __init__(self, weights: np.ndarray, axes: np.ndarray, vectors: np.ndarray, labels: np.ndarray):
        self.weights, self.axes, self.vectors, self.labels = weights, axes, vectors, labels

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> Voters:
        """Work with one copy of the counts as 32-bit numbers, filled block by block."""
        weights = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + 1
        weighted = np.empty(counts.shape, dtype=np.float32)
        for a in range(0, len(counts), 256):
            weighted[a : a + 256] = cls._weigh(counts[a : a + 256].astype(np.float32), weights)
        basis = np.random.default_rng(3).standard_normal((TERMS, DIMENSIONS + 16)).astype(np.float32)
        for _ in range(4):  # subspace iteration towards the leading singular vectors
            basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
        _, _, turn = np.linalg.svd(weighted @ basis, full_matrices=False)
        axes = basis @ turn[:DIMENSIONS].T
        return cls(weights, axes, cls._unit(weighted @ axes), labels.astype(np.float32))

    @staticmethod
    def _weigh(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return Voters._unit(np.sqrt(counts) * weights)

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.sqrt((rows * rows).sum(1, keepdims=True)), 1e-12)

    def score(self, counts: np.ndarray, block: int = 512) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, weighted by cosine; 0.5 without any."""
        out = np.full(len(counts), 0.5)
        k = min(NEIGHBOURS, len(self.labels))
        for a in range(0, len(counts) if k else 0, block):
            cosines = self._unit(self._weigh(counts[a : a + block], self.weights) @ self.axes) @ self.vectors.T
            near = np.argpartition(cosines, -k, axis=1)[:, -k:]
            weight = np.maximum(np.take_along_axis(cosines, near, 1), 1e-6).astype(np.float64) ** 8
            out[a : a + block] = (weight * self.labels[near]).sum(1) / weight.sum(1)
        return np.clip(out, 0, 1)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **vars(self))
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Voters:
        return cls(**np.load(io.BytesIO(data)))


def fit(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = PER_CLASS) -> bytes:
    """A model of ``labels.quality`` from a bounded sample of the usable labelled documents."""

    def vectors(batches):
        for batch in batches:
            counts = count_terms(batch["text"])
            yield pa.RecordBatch.from_pydict({"label": batch["label"], "counts": pa.array([np.minimum(c, 65_535).astype("<u2").tobytes() for c in counts], pa.binary())})

    sample = sample_labelled(docs, labels, "quality", usable, per_class).select("doc_id", "text", "label")
    rows = sample.mapInArrow(vectors, "label int, counts binary").toArrow()
    counts = np.empty((len(rows), TERMS), dtype="<u2")
    for i, c in enumerate(rows["counts"]):
        counts[i] = np.frombuffer(c.as_buffer(), "<u2")
    known = np.array(rows["label"].to_pylist(), dtype=np.float32)
    del rows
    return Voters.fit(counts, known).to_bytes()


def score(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely label 1 is, judged on the whole text.

    NULL and empty texts are compared like others (as zero vectors). A column
    that is already called ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def vote(texts: pa.Array) -> pa.Array:
        voters = Voters.from_bytes(shared.value)
        parts = [voters.score(count_terms(texts[a : a + 1000])) for a in range(0, len(texts), 1000)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn("score", vote(F.col("text")))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document; a third of the labelled ones is held out of the fit."""
    docs = spread(read_table(spark, tables, "documents")).select("doc_id", "text")
    held_out = in_fold("doc_id", 3, 1)
    model = fit(docs, read_table(spark, tables, "labels"), ~held_out)
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
