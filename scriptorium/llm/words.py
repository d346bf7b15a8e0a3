"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of characters other than white space (space and 0x09-0x0D).
All functions work on the UTF-8 bytes of an Arrow column, without making one
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes hashed at a time; bounds the memory of the temporary arrays.
BLOCK = 1 << 20

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20_211_117)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWER = np.ones(4096, dtype=np.uint64)
_POWER[1:] = np.uint64(0x9E3779B97F4A7C15)
_POWER = np.cumprod(_POWER)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins and ends. NULL is empty."""
    texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and past-the-last byte of each word, and the number of words before each text."""
    solid = np.zeros(len(data) + 1, dtype=bool)
    solid[:-1] = ~SPACES[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = solid[:-1]
    before[offsets] = False  # a word never crosses into the next text
    starts = np.flatnonzero(solid & ~before)
    after = solid.copy()
    after[offsets] = False
    ends = np.flatnonzero(solid[:-1] & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, side="right")))
        first, last = starts[at], ends[to - 1]
        place = np.arange(last - first)
        place -= np.repeat(starts[at:to] - first, np.diff(np.append(starts[at:to], last)))
        values = _BYTE[data[first:last]]
        values[SPACES[data[first:last]]] = 0
        values *= _POWER[place & 4095]
        if len(place) > 4096:
            values *= (place >> 12).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        out[at:to] = np.add.reduceat(values, starts[at:to] - first)
        at = to
    return mix(out)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values, by doubling; ``len(words) - length + 1`` results."""
    total, have, span = None, 0, 1
    runs = words
    while True:
        if length & span:
            if total is None:
                total = runs
            else:
                n = min(len(total), max(0, len(runs) - have))
                total = mix(total[:n] * np.uint64(0xD6E8FEB86659FD93) + runs[have : have + n])
            have += span
        if have == length:
            return total[: max(0, len(words) - length + 1)]
        runs = mix(runs[: max(0, len(runs) - span)] * np.uint64(0xA0761D6478BD642F) + runs[span:])
        span *= 2


def slices(offsets: np.ndarray, most: int = 4 * BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``most`` bytes each (a longer text stands alone)."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield at, min(to, n)
        at = to


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``id`` (doc_id, NULL as the least number) and ``row`` (a hash of the text).

    Unlike a running number, the pair is the same however often and in whatever
    order the rows are read. Columns of these names are replaced.
    """
    return docs.withColumn("id", F.coalesce("doc_id", F.lit(-(2**63)))).withColumn("row", F.xxhash64("text"))
