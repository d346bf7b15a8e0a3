"""Byte-level BPE encoding and decoding of whole texts.

Encoding cuts long texts into overlapping chunks, which are pre-tokenised in
parallel. Two scans of a text that share one pre-token boundary agree from
there on, so neighbouring chunks are stitched at the first boundary that both
of them found inside their overlap. Decoding concatenates the raw bytes of the
ids.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.session import spread
from scriptorium.tables import read_table

#: The published split pattern of the vocabulary's pre-tokeniser.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of a chunk, and of the part that it shares with the next one.
CHUNK_CHARS, OVERLAP_CHARS = 32_768, 1_024

#: Pieces whose ids a worker remembers.
CACHED_PIECES = 200_000

SPACE_AFTER_SPACE = re.compile(r"\s ")


def read_ranks(path: str) -> bytes:
    """The content of a tiktoken rank file (under 1 MB for the public vocabularies)."""
    with open(path, "rb") as f:
        return f.read()


class Coder:
    """Encodes and decodes texts with one rank file; remembers the ids of frequent pieces."""

    _made: dict[int, Coder] = {}

    def __init__(self, ranks: bytes):
        import regex
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.tokens = [b""] * (max(table.values(), default=-1) + 1)
        for token, rank in table.items():
            self.tokens[rank] = token
        self.runs = regex.compile(r"\s*\S+|\s+")
        self.plain = _Remembered(self.encoding.encode_ordinary, "")
        self.spaced = _Remembered(self.encoding.encode_ordinary, " ")

    @classmethod
    def of(cls, ranks: bytes) -> Coder:
        """The worker's coder for these ranks."""
        key = hash(ranks)
        if key not in cls._made:
            cls._made[key] = cls(ranks)
        return cls._made[key]

    def encode_pieces(self, text: str) -> tuple[list[bytes], list[int]]:
        """Ids (as little-endian 32-bit bytes) and character lengths of the text's pieces.

        A piece ends where white space follows another character. Every scan of
        the split pattern has a boundary there, so pieces are encoded alone.
        """
        if SPACE_AFTER_SPACE.search(text):
            pieces = self.runs.findall(text)
            return [self.plain[p] for p in pieces], [len(p) for p in pieces]
        first, *rest = text.split(" ")
        return [self.plain[first], *map(self.spaced.__getitem__, rest)], [len(first), *(len(p) + 1 for p in rest)]

    def encode(self, text: str) -> bytes:
        if SPACE_AFTER_SPACE.search(text):
            return b"".join(map(self.plain.__getitem__, self.runs.findall(text)))
        first, *rest = text.split(" ")
        return self.plain[first] + b"".join(map(self.spaced.__getitem__, rest))


class _Remembered(dict):
    """Ids of a piece after ``lead``; the first pieces seen, which hold the frequent ones, are kept."""

    def __init__(self, encode, lead: str):
        super().__init__()
        self.encode, self.lead = encode, lead

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode(self.lead + piece), dtype="<i4").tobytes()
        if len(self) < CACHED_PIECES and len(piece) < 40:
            self[piece] = ids
        return ids


def _id_lists(encoded: list[bytes]) -> pa.Array:
    offsets = np.zeros(len(encoded) + 1, dtype=np.int64)
    np.cumsum([len(e) // 4 for e in encoded], out=offsets[1:])
    values = np.frombuffer(b"".join(encoded), dtype="<i4")
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def encode_column(text: Column, ranks) -> Column:
    """Ids of each text, encoded in one go; ``ranks`` is a broadcast rank file. NULL counts as empty."""

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        coder = Coder.of(ranks.value)
        return _id_lists([coder.encode(t or "") for t in texts.to_pylist()])

    return encode_texts(text)


def encode(docs: DataFrame, ranks_path: str, *, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with a column ``ids`` holding the token ids of the whole text.

    NULL and empty texts get an empty list. Rows are kept as they are, repeated
    ones too; a column that is already called ``ids`` is replaced.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    is_long = F.coalesce(F.length(text) > CHUNK_CHARS, F.lit(False))
    short = docs.where(~is_long).withColumn(ids, encode_column(F.col(text), ranks))
    long = docs.where(is_long).drop(ids).withColumn("_key", F.sha2(F.col(text), 256))
    stitched = _encode_chunked(long.select("_key", F.col(text).alias("_text")), ranks)
    joined = long.join(stitched, "_key", "left")
    # A run of one kind of character can fill a whole overlap; such a text is encoded in one go.
    again = encode_column(F.when(F.col("_ids").isNull(), F.col(text)), ranks)
    whole = joined.withColumn("_again", again).withColumn(ids, F.coalesce("_ids", "_again"))
    return short.unionByName(whole.select(*short.columns))


def _encode_chunked(texts: DataFrame, ranks) -> DataFrame:
    """(_key, _ids) of each distinct text; _ids is NULL where two chunks share no boundary."""
    starts = F.sequence(F.lit(0), F.floor((F.length("_text") - 1) / CHUNK_CHARS).cast("int"))
    chunks = (
        texts.dropDuplicates(["_key"])
        .select("_key", "_text", F.explode(starts).alias("_no"))
        .select("_key", "_no", F.col("_text").substr(F.col("_no") * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS + OVERLAP_CHARS)).alias("_chunk"))
        .repartition("_key", "_no")
    )

    def scan(batches):
        coder = Coder.of(ranks.value)
        for batch in batches:
            rows = batch.to_pydict()
            pieces = [coder.encode_pieces(t) for t in rows["_chunk"]]
            yield pa.RecordBatch.from_pydict(
                {
                    "_key": rows["_key"],
                    "_no": pa.array(rows["_no"], pa.int32()),
                    "_ids": pa.array([b"".join(ids) for ids, _ in pieces], pa.binary()),
                    "_counts": pa.array([np.array([len(i) // 4 for i in ids], "<i4").tobytes() for ids, _ in pieces], pa.binary()),
                    "_ends": pa.array([np.cumsum(lengths).astype("<i4").tobytes() for _, lengths in pieces], pa.binary()),
                }
            )

    scanned = chunks.mapInArrow(scan, "_key string, _no int, _ids binary, _counts binary, _ends binary")
    return scanned.groupBy("_key").applyInPandas(stitch_chunks, "_key string, _ids array<int>")


def stitch_chunks(chunks: pd.DataFrame) -> pd.DataFrame:
    """Join one text's chunks at the first piece boundary that neighbours share in their overlap."""
    chunks = chunks.sort_values("_no")
    parts, begin = [], 0  # begin: where in the chunk the pieces that count start
    rows = [tuple(np.frombuffer(r, "<i4") for r in row) for row in zip(chunks._ids, chunks._counts, chunks._ends)]
    for k, (ids, counts, ends) in enumerate(rows):
        starts = np.concatenate([[0], np.cumsum(counts)])
        first = np.searchsorted(ends, begin, side="right") if begin else 0
        if k + 1 == len(rows):
            parts.append(ids[starts[first] :])
            break
        # The last boundary is left out: that piece may go on after the chunk.
        mine = ends[:-1][ends[:-1] >= CHUNK_CHARS] - CHUNK_CHARS
        shared = np.intersect1d(mine, np.concatenate([[0], rows[k + 1][2]]))
        if not len(shared):
            return pd.DataFrame({"_key": [chunks._key.iloc[0]], "_ids": [None]})
        begin = int(shared[0])
        last = np.searchsorted(ends, begin + CHUNK_CHARS, side="right")
        parts.append(ids[starts[first] : starts[last]])
    return pd.DataFrame({"_key": [chunks._key.iloc[0]], "_ids": [np.concatenate(parts)]})


def decode(encoded: DataFrame, ranks_path: str, *, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the raw bytes of its ids, which need not be valid UTF-8; NULL ids give no bytes."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def join_bytes(lists: pa.Array) -> pa.Array:
        token = Coder.of(ranks.value).tokens.__getitem__
        return pa.array([b"".join(map(token, x.values.to_numpy(zero_copy_only=False).tolist())) if x.is_valid else b"" for x in lists], pa.binary())

    return encoded.withColumn(decoded, join_bytes(F.col(ids)))


def round_trip_digests(spark: SparkSession, tables: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of ids and decoded bytes."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spread(read_table(spark, tables, "documents")).select("doc_id", "text")
    return decode(encode(docs, path), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
