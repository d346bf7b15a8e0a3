"""Toxicity of texts by a small bidirectional gated recurrent network.

Each word enters as hashed buckets of the word itself and of its first and last
characters. The network reads overlapping windows of words in both directions,
pools them with attention and scores each window; a text is as toxic as its
worst window. Labels belong to whole texts, so training looks in each text for
the window that the present network finds worst and learns from that one.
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

#: Words of a window, and words between the starts of two windows.
WINDOW, STRIDE = 48, 32

#: Hashed buckets of each input, the last of which is padding; embedding and hidden sizes.
BUCKETS, EMBED, HIDDEN = 4097, 12, 8

#: Labelled documents of each class that the fit sees at most.
PER_CLASS = 2000

EPOCHS, BATCH, RATE = 8, 256, 0.01


def word_inputs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Three buckets for each word: the whole word without outer signs, its first and its last characters."""
    plain = (data >= 128) | ((data | 32) >= 97) & ((data | 32) <= 122)
    starts, ends = starts.copy(), ends.copy()
    for _ in range(3):  # leave out up to three signs on either side, as in a quoted word
        starts += ~plain[starts] & (starts < ends - 1)
        ends -= ~plain[ends - 1] & (starts < ends - 1)
    lower = np.where((data >= 65) & (data <= 90), data | 32, data)
    out = np.empty((len(starts), 3), dtype=np.uint16)
    # Trimmed signs lie between words, where hashing would take them for part of the word before.
    blank = np.ones(len(data), dtype=bool)
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    blank = np.cumsum(edges[:-1]) == 0
    lower[blank] = 32
    out[:, 0] = words.hash_words(lower, starts, ends) % np.uint64(BUCKETS - 1)
    for column, step, edge in ((1, 1, starts), (2, -1, ends - 1)):
        code = np.zeros(len(starts), dtype=np.uint64)
        for k in range(4):
            at = edge + step * k
            inside = (at >= starts) & (at < ends)
            code = code * np.uint64(257) + np.where(inside, lower[np.clip(at, 0, len(data) - 1)].astype(np.uint64) + np.uint64(1), np.uint64(0))
        out[:, column] = words.mix(code + np.uint64(column)) % np.uint64(BUCKETS - 1)
    return out


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(windows, WINDOW, 3) buckets of all windows, and the text of each. A text without words has one empty window."""
    data, offsets = words.text_bytes(texts)
    starts, ends, first = words.find_words(data, offsets)
    inputs = np.concatenate([word_inputs(data, starts, ends), np.full((1, 3), BUCKETS - 1, np.uint16)])
    sizes = np.diff(first)
    counts = np.maximum(1, -(-(sizes - (WINDOW - STRIDE)) // STRIDE))
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = (first[:-1][text] + number * STRIDE)[:, None] + np.arange(WINDOW)
    places[places >= first[1:][text][:, None]] = len(inputs) - 1
    return inputs[places], text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Embeddings, one gated recurrent layer in each direction, attention pooling and a logistic output."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = weights

    @classmethod
    def new(cls, seed: int = 11) -> Network:
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        weights = {"embed": normal(3, BUCKETS, EMBED, scale=0.1), "attend": normal(2 * HIDDEN, HIDDEN, scale=0.3), "query": normal(HIDDEN, scale=0.3), "out": normal(2 * HIDDEN, scale=0.3), "bias": np.zeros(1, np.float32)}
        weights["embed"][:, -1] = 0
        for d in "fb":
            weights |= {f"in_{d}": normal(EMBED, 3 * HIDDEN, scale=0.3), f"hidden_{d}": normal(HIDDEN, 3 * HIDDEN, scale=0.3), f"bias_{d}": np.zeros(3 * HIDDEN, np.float32)}
        return cls(weights)

    def _read(self, projected: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """Hidden states of one direction; ``projected`` is (time, windows, 3 * HIDDEN)."""
        h = np.zeros((projected.shape[1], HIDDEN), np.float32)
        out, n = np.empty((*projected.shape[:2], HIDDEN), np.float32), HIDDEN
        for t in range(len(projected)) if d == "f" else range(len(projected) - 1, -1, -1):
            x, u = projected[t], h @ self.w[f"hidden_{d}"]
            gates = _sigmoid(x[:, : 2 * n] + u[:, : 2 * n])
            z, r = gates[:, :n], gates[:, n:]
            new = np.tanh(x[:, 2 * n :] + r * u[:, 2 * n :])
            if keep is not None:
                keep.append((t, h, z, r, new, u[:, 2 * n :]))
            h = new + z * (h - new)
            out[t] = h
        return out

    def _pool(self, states: np.ndarray, blank: np.ndarray):
        hidden = np.tanh(states @ self.w["attend"])
        weight = hidden @ self.w["query"] - 30 * blank
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        return hidden, weight, (weight[..., None] * states).sum(0)

    def logits(self, windows: np.ndarray, block: int = 1024) -> np.ndarray:
        out = np.empty(len(windows), np.float32)
        tables = {d: self.w["embed"] @ self.w[f"in_{d}"] for d in "fb"}
        for a in range(0, len(windows), block):
            x = windows[a : a + block].transpose(1, 0, 2)
            read = [self._read(sum(tables[d][k][x[..., k]] for k in range(3)) + self.w[f"bias_{d}"], d) for d in "fb"]
            pooled = self._pool(np.concatenate(read, 2), x[..., 0] == BUCKETS - 1)[2]
            out[a : a + block] = pooled @ self.w["out"] + self.w["bias"]
        return out

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy, by back-propagation through time."""
        w, n = self.w, HIDDEN
        x = windows.transpose(1, 0, 2)
        embedded = sum(w["embed"][k][x[..., k]] for k in range(3))
        kept: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._read(embedded @ w[f"in_{d}"] + w[f"bias_{d}"], d, kept[d]) for d in "fb"], 2)
        hidden, weight, pooled = self._pool(states, x[..., 0] == BUCKETS - 1)
        error = (_sigmoid(pooled @ w["out"] + w["bias"]) - labels) / len(labels)
        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * w["out"]
        d_weight = (states * d_pooled).sum(2)
        d_weight = weight * (d_weight - (weight * d_weight).sum(0))
        d_hidden = d_weight[..., None] * w["query"] * (1 - hidden**2)
        g["query"] = np.tensordot(d_weight, hidden, 2)
        g["attend"] = np.tensordot(states, d_hidden, ([0, 1], [0, 1]))
        d_states = weight[..., None] * d_pooled + d_hidden @ w["attend"].T
        d_embedded = np.zeros_like(embedded)
        for side, d in enumerate("fb"):
            d_x, d_h = np.empty((*x.shape[:2], 3 * n), np.float32), 0
            g[f"hidden_{d}"] = np.zeros_like(w[f"hidden_{d}"])
            for t, before, z, r, new, u in reversed(kept[d]):
                d_h = d_h + d_states[t][:, side * n : (side + 1) * n]
                d_new = d_h * (1 - z) * (1 - new**2)
                d_z, d_r = d_h * (before - new) * z * (1 - z), d_new * u * r * (1 - r)
                d_x[t] = np.concatenate([d_z, d_r, d_new], 1)
                d_u = np.concatenate([d_z, d_r, d_new * r], 1)
                g[f"hidden_{d}"] += before.T @ d_u
                d_h = d_h * z + d_u @ w[f"hidden_{d}"].T
            g[f"in_{d}"] = np.tensordot(embedded, d_x, ([0, 1], [0, 1]))
            g[f"bias_{d}"] = d_x.sum((0, 1))
            d_embedded += d_x @ w[f"in_{d}"].T
        g["embed"] = np.zeros_like(w["embed"])
        for k in range(3):
            np.add.at(g["embed"][k], x[..., k].ravel(), d_embedded.reshape(-1, EMBED))
        g["embed"][:, -1] = 0
        return g

    @classmethod
    def fit(cls, windows: np.ndarray, text: np.ndarray, labels: np.ndarray, seed: int = 11) -> Network:
        """Learn from ``labels`` of the texts that the windows belong to; ``text`` is in ascending order.

        Without labels, the network scores every text as 0.
        """
        net, rng = cls.new(seed), np.random.default_rng(seed)
        if not len(labels):
            net.w["out"][:], net.w["bias"][:] = 0, -100
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.w.items()}
        step, bounds = 0, np.searchsorted(text, np.arange(len(labels) + 1))
        for epoch in range(EPOCHS if len(labels) else 0):
            logits = net.logits(windows) if epoch else rng.standard_normal(len(windows))
            order = np.lexsort((logits, text))
            worst = order[bounds[1:] - 1]
            other = np.flatnonzero(labels[text] == 0)  # every window of a clean text is clean
            chosen = np.concatenate([worst, rng.choice(other, min(len(other), len(worst)), replace=False)])
            rng.shuffle(chosen)
            for a in range(0, len(chosen), BATCH):
                part, step = chosen[a : a + BATCH], step + 1
                rate = RATE * min(1, 2 * (1 - epoch / EPOCHS))
                for k, g in net.gradients(windows[part], labels[text[part]].astype(np.float32)).items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    net.w[k] -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
        return net

    def score(self, texts: pa.Array) -> np.ndarray:
        """The highest probability among each text's windows."""
        out = np.zeros(len(texts))
        _, offsets = words.text_bytes(texts)
        for a, b in words.slices(offsets, words.BLOCK):
            windows, text = cut_windows(texts[a:b])
            np.maximum.at(out, a + text, _sigmoid(self.logits(windows).astype(np.float64)))
        return out

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.w)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Network:
        return cls(dict(np.load(io.BytesIO(data))))


def fit(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = PER_CLASS) -> bytes:
    """A network for ``labels.toxic`` from all windows of a bounded sample of the usable labelled documents."""

    def read(batches):
        for batch in batches:
            cut = [cut_windows(batch["text"][i : i + 1])[0].tobytes() for i in range(len(batch))]
            yield pa.RecordBatch.from_pydict({"label": batch["label"], "windows": pa.array(cut, pa.binary())})

    sample = sample_labelled(docs, labels, "toxic", usable, per_class).select("doc_id", "text", "label")
    rows = sample.mapInArrow(read, "label int, windows binary").toArrow()
    each = [np.frombuffer(x, np.uint16).reshape(-1, WINDOW, 3) for x in rows["windows"].to_pylist()]
    windows = np.concatenate(each) if each else np.zeros((0, WINDOW, 3), np.uint16)
    text = np.repeat(np.arange(len(each)), [len(x) for x in each])
    return Network.fit(windows, text, np.array(rows["label"].to_pylist(), dtype=np.int64)).to_bytes()


def score(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely label 1 is, judged on all windows of the text.

    NULL and empty texts are scored as one empty window. A column that is
    already called ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def worst_window(texts: pa.Array) -> pa.Array:
        return pa.array(Network.from_bytes(shared.value).score(texts))

    return docs.withColumn("score", worst_window(F.col("text")))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document; a quarter of the labelled ones is held out of the fit."""
    docs = spread(read_table(spark, tables, "documents")).select("doc_id", "text")
    held_out = in_fold("doc_id", 4, 2)
    model = fit(docs, read_table(spark, tables, "labels"), ~held_out)
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
