"""Remove every byte string that occurs more than once in a collection of texts.

A first pass marks content-defined anchors, so that equal strings have the same
anchor, and counts them. Only strings around recurring anchors can repeat. These
are sorted column by column, as in the construction of a Burrows-Wheeler
transform for many documents: each round inserts one more symbol of every
string, from the last to the first, and updates the collection's order and
which neighbours share their whole prefix. Spark's shuffle files hold the strings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm import words
from scriptorium.session import materialize, spread
from scriptorium.tables import read_table

#: Bytes of a string that counts as repeated, and of an anchor.
LENGTH, ANCHOR = 200, 32

#: Recurring anchors that are broadcast at a time (9 bytes each).
SHARD = 6_000_000

#: Stretches of text sorted together, on average; anchors with more have their strings counted by hash.
TOGETHER = 4_000

BLOCK = 1 << 19
_PRIME = 0x9E3779B97F4A7C15
_UP = np.cumprod(np.append(np.uint64(1), np.full(BLOCK + LENGTH, _PRIME, np.uint64)))
_DOWN = np.cumprod(np.append(np.uint64(1), np.full(BLOCK + LENGTH, pow(_PRIME, -1, 1 << 64), np.uint64)))
_VALUE = words.mix(np.arange(1, 257, dtype=np.uint64))


def _blocks(offsets: np.ndarray):
    """Byte ranges of at most BLOCK starts each; long texts are cut, and the next bytes are read along."""
    at, end = 0, int(offsets[-1])
    while at < end:
        yield at, min(at + BLOCK, end), min(at + BLOCK + LENGTH - 1, end)
        at += BLOCK


def stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Runs of consecutive strings with the same anchor: first byte, number of strings, anchor hash, content hash."""
    out = []
    for begin, stop, read in _blocks(offsets):
        part = data[begin:read]
        n = min(stop - begin, len(part) - LENGTH + 1)
        if n <= 0:
            continue
        total = np.append(np.uint64(0), np.cumsum(_VALUE[part] * _UP[: len(part)]))
        anchors = (total[ANCHOR:] - total[:-ANCHOR]) * _DOWN[: len(part) - ANCHOR + 1]
        anchors ^= anchors >> np.uint64(32)
        anchors *= np.uint64(0xD6E8FEB86659FD93)
        # The low bits hold the place, so that the first of equal anchors is the least.
        least = (anchors & np.uint64(0xFFFFFFFFFFF00000)) | np.arange(len(anchors), dtype=np.uint64)
        span, wide = 1, LENGTH - ANCHOR + 1
        while span < wide:
            step = min(span, wide - span)
            least = np.minimum(least[: len(least) - step], least[step:])
            span += step
        place = (least[:n] & np.uint64(0xFFFFF)).astype(np.int64)
        ends = offsets[np.searchsorted(offsets, begin, side="right") : np.searchsorted(offsets, read, side="left") + 1] - begin
        for end in ends:  # strings that reach into the next text
            place[max(0, end - LENGTH + 1) : end] = -1
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if n else np.zeros(0, np.int64)
        size = np.diff(np.append(first, n))
        real = place[first] >= 0
        first, size = first[real], size[real]
        content = (total[first + size + LENGTH - 1] - total[first]) * _DOWN[first]
        content = words.mix(content + words.mix((place[first] - first).astype(np.uint64) * np.uint64(1 << 20) + size.astype(np.uint64)))
        out.append(np.stack([first.astype(np.uint64) + np.uint64(begin), size.astype(np.uint64), anchors[place[first]], content]))
    return np.concatenate(out, 1) if out else np.zeros((4, 0), np.uint64)


def repeated_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the strings of LENGTH bytes at ``starts`` occur more than once there.

    Column by column, from the last: ``column`` lists the next symbol of each string
    in the order so far (the transform's column), and a stable sort by it gives the
    new order. Strings of one class are equal in all columns inserted so far.
    """
    order, group = np.arange(len(starts)), np.zeros(len(starts), dtype=np.int32)
    for k in reversed(range(LENGTH)):
        column = data[starts[order] + k]
        by = np.argsort(column, kind="stable")
        order, column, group = order[by], column[by], group[by]
        new = np.ones(len(by), dtype=bool)
        new[1:] = (column[1:] != column[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new, dtype=np.int32)
    out = np.zeros(len(starts), dtype=bool)
    if len(starts):
        out[order] = np.bincount(group)[group] > 1
    return out


def _slices(batch: pa.RecordBatch):
    data, offsets = words.text_bytes(batch["text"])
    for a, b in words.slices(offsets):
        part, ends = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        yield a, b, part, ends, stretches(part, ends)


def _count(batches):
    for batch in batches:
        for *_, (_, _, anchors, content) in _slices(batch):
            _, at, n = np.unique(content, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors[at].view(np.int64)), pa.array(content[at].view(np.int64)), pa.array(n.astype(np.int64))], names=["anchor", "content", "n"])


def _candidates(docs: DataFrame, shared) -> DataFrame:
    """Stretches at recurring anchors, with their row; ``text`` only where their contents differ."""

    def find(batches):
        known, mixed = shared.value
        for batch in batches:
            for a, b, data, ends, (first, size, anchors, _) in _slices(batch):
                at = np.minimum(np.searchsorted(known, anchors), max(len(known) - 1, 0))
                hit = np.flatnonzero(known[at] == anchors) if len(known) else np.zeros(0, np.int64)
                first, size, at = first[hit].astype(np.int64), size[hit].astype(np.int64), at[hit]
                text = np.searchsorted(ends, first, side="right") - 1
                raw = data.tobytes()
                strings = [raw[f : f + s + LENGTH - 1] if m else None for f, s, m in zip(first.tolist(), size.tolist(), mixed[at])]
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(["id", "row"]).slice(a, b - a).take(pa.array(text)).columns, pa.array(first - ends[text]), pa.array(size), pa.array(anchors[hit].view(np.int64)), pa.array(mixed[at].astype(np.int32)), pa.array(strings, pa.binary())],
                    names=["id", "row", "start", "size", "anchor", "mixed", "text"],
                )

    return docs.mapInArrow(find, "id long, row long, start long, size long, anchor long, mixed int, text binary")


def _sort_strings(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated byte ranges of one bucket of stretches. Equal stretches are whole repeats and are sorted once."""
    code, _ = pd.factorize(rows["text"])
    copied = np.bincount(code)[code] > 1
    found = rows[copied]
    found = pd.DataFrame({"id": found["id"], "row": found["row"], "start": found["start"], "end": found["start"] + found["size"] + LENGTH - 1})
    rows, copied = rows[~pd.Series(code).duplicated().to_numpy()], copied[~pd.Series(code).duplicated().to_numpy()]
    sizes = rows["size"].to_numpy()
    before = np.cumsum(np.append(0, sizes + LENGTH - 1))[:-1]
    which = np.repeat(np.arange(len(rows)), sizes)
    inner = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    again = np.flatnonzero(repeated_starts(np.frombuffer(b"".join(rows["text"]), np.uint8), before[which] + inner))
    cut = np.flatnonzero(np.append(True, (np.diff(again) != 1) | (np.diff(which[again]) != 0))) if len(again) else again
    head, tail = again[cut], again[np.append(cut[1:], len(again)) - 1] if len(again) else again
    begin = rows["start"].to_numpy()[which[head]]
    head, tail, begin = (x[~copied[which[head]]] for x in (head, tail, begin))
    single = pd.DataFrame({"id": rows["id"].to_numpy()[which[head]], "row": rows["row"].to_numpy()[which[head]], "start": begin + inner[head], "end": begin + inner[tail] + LENGTH})
    return pd.concat([found, single])


def _hash_strings(batches):
    """A hash of every string in stretches whose anchor is too frequent for one task."""
    for batch in batches:
        for doc, row, start, size, text in zip(*(batch[c].to_pylist() for c in ("id", "row", "start", "size", "text"))):
            total = np.append(np.uint64(0), np.cumsum(_VALUE[np.frombuffer(text, np.uint8)] * _UP[: len(text)]))
            strings = words.mix((total[LENGTH:] - total[:-LENGTH]) * _DOWN[:size])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size, doc)), pa.array(np.full(size, row)), pa.array(start + np.arange(size)), pa.array(strings.view(np.int64))], names=["id", "row", "start", "string"])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(id, row, start, end) byte ranges of ``docs`` (id, row, text) that repeated strings cover; they may overlap."""
    context = docs.sparkSession.sparkContext
    counts = docs.select("text").mapInArrow(_count, "anchor long, content long, n long").groupBy("anchor", "content").agg(F.sum("n").alias("n"))
    anchors = materialize(counts.groupBy("anchor").agg(F.sum("n").alias("n"), (F.count("*") > 1).alias("mixed")).where("n > 1"))
    shards = max(1, -(-anchors.count() // (SHARD * 9 // 10)))
    found = None
    for k in range(shards):
        part = anchors.where(F.pmod(F.xxhash64("anchor"), F.lit(shards)) == k).toArrow()
        known = np.array(part["anchor"], dtype=np.int64).view(np.uint64)
        kind = np.array(part["mixed"], dtype=np.int8) * np.where(np.array(part["n"], dtype=np.int64) > 5 * TOGETHER, 2, 1).astype(np.int8)
        order = np.argsort(known)
        part = _candidates(docs, context.broadcast((known[order], kind[order])))
        found = part if found is None else found.union(part)
    found = materialize(found)
    whole = found.where("mixed = 0").select("id", "row", "start", (F.col("start") + F.col("size") + LENGTH - 1).alias("end"))
    some = found.where("mixed = 1")
    buckets = max(1, -(-some.count() // TOGETHER))
    sorted_ = some.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets))).applyInPandas(_sort_strings, "id long, row long, start long, end long")
    strings = found.where("mixed = 2").mapInArrow(_hash_strings, "id long, row long, start long, string long")
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    hot = strings.join(again, "string").select("id", "row", "start", (F.col("start") + LENGTH).alias("end"))
    return whole.union(sorted_).union(hot)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (bytes), ``removed`` (bytes), ``spans`` (removed runs) and ``kept`` (bytes).

    A byte is removed if a string of 200 bytes covers it that also starts anywhere
    else, in the same text or another; all occurrences go. NULL texts are empty.
    Repeated rows count as texts of their own. What is kept need not be valid UTF-8.
    Columns of these names are replaced.
    """
    docs = words.with_row_key(docs.drop("size", "removed", "spans", "kept"))
    ranges = repeated_ranges(docs.select("id", "row", "text")).groupBy("id", "row").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    @F.arrow_udf("struct<size: long, removed: long, spans: long, kept: binary>")
    def cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        out = []
        for text, a, b in zip(texts, starts, ends):
            raw = (text.as_py() or "").encode()
            if not a.is_valid:
                out.append({"size": len(raw), "removed": 0, "spans": 0, "kept": raw})
                continue
            change = np.zeros(len(raw) + 1, dtype=np.int64)
            np.add.at(change, np.array(a.as_py()), 1)
            np.add.at(change, np.array(b.as_py()), -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            out.append({"size": len(raw), "removed": int(gone.sum()), "spans": spans, "kept": np.frombuffer(raw, np.uint8)[~gone].tobytes()})
        return pa.array(out, pa.struct([("size", pa.int64()), ("removed", pa.int64()), ("spans", pa.int64()), ("kept", pa.binary())]))

    joined = docs.join(ranges, ["id", "row"], "left").withColumn("_cut", cut("text", "starts", "ends"))
    return joined.select(*[c for c in docs.columns if c not in ("id", "row")], "_cut.*")


def repeat_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Remove repeated byte strings from all documents; return sizes and a digest of what is kept."""
    cut = remove_repeats(spread(read_table(spark, tables, "documents")).select("doc_id", "text"))
    return cut.select("doc_id", F.col("size").alias("n_bytes"), F.col("removed").alias("n_removed"), F.col("spans").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
