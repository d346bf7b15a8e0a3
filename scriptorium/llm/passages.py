"""Remove repeated passages of words, all but their first occurrence.

Short phrases that recur in the corpus are picked so that every recurring
passage holds one of them. They are compiled into Aho-Corasick automata, one for
the texts that are read together, which holds the phrases that these can contain. So
each text is read by one automaton, however large the corpus is. Around each phrase
found, whole windows of words are compared, and a window that started earlier is removed.
Texts that are read together are compared at once; only the first place of each
of their windows is left to compare with the rest of the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptorium.llm import words
from scriptorium.session import materialize, spread
from scriptorium.tables import read_table

#: Words of a passage that counts as repeated, and of a phrase.
WINDOW, PHRASE = 20, 3

#: Phrases of one automaton at most (about 270 MB in each worker). Only texts of many MB need several.
SHARD = 400_000

#: Bits of a block of the filter of recurring phrases, and of the whole filter at most (64 MB in each worker).
BLOCK_BITS, FILTER_BITS = 1 << 19, 1 << 29


def word_codes(hashes: np.ndarray) -> np.ndarray:
    """A 15-bit code for each word. Words can share one, so whole windows are compared in the end."""
    return (hashes >> np.uint64(49)).astype(np.int64)


def spell(codes: np.ndarray) -> str:
    """Codes as three letters each, of three different alphabets; small alphabets keep an automaton fast."""
    letters = np.stack([codes >> 10, (codes >> 5 & 31) + 32, (codes & 31) + 64], 1) + 32
    return letters.astype(np.uint8).tobytes().decode("latin-1")


def _order(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every phrase (three codes in one number) and its place in an order of all phrases.

    Phrases of long words come first, since they recur by chance less often.
    """
    codes = word_codes(hashes)
    n = max(0, len(codes) - PHRASE + 1)
    packed = codes[:n] << 30 | codes[1 : n + 1] << 15 | codes[2 : n + 2]
    length = sizes[:n] + sizes[1 : n + 1] + sizes[2 : n + 2]
    order = words.mix(packed.astype(np.uint64)) >> np.uint64(4)
    return packed, order | np.maximum(0, 15 - length).astype(np.uint64) << np.uint64(60)


def _least(order: np.ndarray) -> np.ndarray:
    """The least phrase of each window, by doubling."""
    span, wide = 1, WINDOW - PHRASE + 1
    while span < wide:
        step = min(span, wide - span)
        order = np.minimum(order[: max(0, len(order) - step)], order[step:])
        span += step
    return order


def _whole(n: int, first: np.ndarray) -> np.ndarray:
    """Which of the first ``n`` windows lie within one text."""
    whole = np.ones(n, dtype=bool)
    for end in first[1:-1]:
        whole[max(0, end - WINDOW + 1) : end] = False
    return whole


def phrases(hashes: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The phrases picked in the texts: the least one of each window, so that equal windows pick the same."""
    packed, order = _order(hashes, sizes)
    least = _least(order)
    least = np.where(_whole(len(least), first), least, np.uint64(0xFFFFFFFFFFFFFFFF))
    chosen = np.zeros(len(packed), dtype=bool)
    for shift in range(WINDOW - PHRASE + 1 if len(least) else 0):
        chosen[shift : shift + len(least)] |= order[shift : shift + len(least)] == least
    return packed[chosen]


def _scan(texts: pa.Array):
    """(range of texts, word hashes, word sizes, first word of each text), a few MB at a time."""
    data, offsets = words.text_bytes(texts)
    for a, b in words.slices(offsets):
        part = data[offsets[a] : offsets[b]]
        starts, ends, first = words.find_words(part, offsets[a : b + 1] - offsets[a])
        yield a, b, words.hash_words(part, starts, ends), ends - starts, first


def recurring_phrases(docs: DataFrame) -> DataFrame:
    """Picked phrases that occur at least twice."""

    def pick(batches):
        for batch in batches:
            for _, _, hashes, sizes, first in _scan(batch["text"]):
                found, n = np.unique(phrases(hashes, sizes, first), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n.astype(np.int64))], names=["phrase", "n"])

    return docs.select("text").mapInArrow(pick, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n")).where("n > 1").select("phrase")


def phrase_filter(recurring: DataFrame) -> np.ndarray:
    """Bits of which one is set for each of the phrases.

    A few other phrases share their bits, more of them once the filter has its full size.
    They only cause more windows to be compared.
    """
    size = BLOCK_BITS
    wanted = 16 * recurring.count()
    while size < min(wanted, FILTER_BITS):
        size *= 2

    def fill(phrases: pa.Table) -> pa.Table:
        place = _filter_places(phrases["phrase"].to_numpy(), size)
        bits = np.zeros(BLOCK_BITS, dtype=bool)
        bits[place % BLOCK_BITS] = True
        return pa.table({"block": pa.array(place[:1] // BLOCK_BITS), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    @F.arrow_udf("long")
    def block(phrase: pa.Array) -> pa.Array:
        return pa.array(_filter_places(phrase.to_numpy(), size) // BLOCK_BITS)

    blocks = recurring.groupBy(block("phrase").alias("of")).applyInArrow(fill, "block long, bits binary").toArrow()
    out = np.zeros((size // BLOCK_BITS, BLOCK_BITS // 8), dtype=np.uint8)
    for at, bits in zip(blocks["block"].to_pylist(), blocks["bits"]):
        out[at] = np.frombuffer(bits.as_buffer(), np.uint8)
    return out.ravel()


def _filter_places(packed: np.ndarray, size: int) -> np.ndarray:
    return (words.mix(packed.astype(np.uint64) + np.uint64(1)) % np.uint64(size)).astype(np.int64)


def _in_filter(packed: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = _filter_places(packed, 8 * len(bits))
    return bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 == 1


class Automaton:
    """Finds phrases in a string of words."""

    def __init__(self, packed: np.ndarray):
        import ahocorasick

        joined = spell(np.stack([packed >> 30, packed >> 15 & 0x7FFF, packed & 0x7FFF], 1).ravel())
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i in range(0, len(joined), 3 * PHRASE):
            self.trie.add_word(joined[i : i + 3 * PHRASE], 1)
        self.trie.make_automaton()

    def find(self, spelled: str) -> np.ndarray:
        """First word of every phrase found."""
        return np.fromiter((end for end, _ in self.trie.iter(spelled)), np.int64) // 3 - PHRASE + 1


def recurring_windows(hashes: np.ndarray, sizes: np.ndarray, first: np.ndarray, bits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window within one text whose picked phrase recurs, and that phrase's place in the order.

    An automaton holds ``most`` phrases at most.
    """
    _, order = _order(hashes, sizes)
    picked = np.unique(phrases(hashes, sizes, first))
    picked = picked[_in_filter(picked, bits)]
    if not len(picked):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    found = np.full(len(order), 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    spelled = spell(word_codes(hashes))
    for at in range(0, len(picked), most):
        places = Automaton(picked[at : at + most]).find(spelled)
        found[places] = order[places]
    least = _least(order)
    start = np.flatnonzero((_least(found) == least) & _whole(len(least), first))
    return start, least[start]


def _late_places(window: np.ndarray, id_: np.ndarray, row: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which places come after another place of the same window."""
    order = np.lexsort((start, row, id_, window))
    w, place = window[order], [c[order] for c in (id_, row, start)]
    begins = np.flatnonzero(np.append(True, w[1:] != w[:-1])[: len(w)])
    first = np.repeat(begins, np.diff(np.append(begins, len(w))))
    late = np.zeros(len(w), dtype=bool)
    late[order] = np.any([c != c[first] for c in place], axis=0)
    return late


def _windows(docs: DataFrame, bits) -> DataFrame:
    """Windows to compare, as runs of consecutive ones with the same picked phrase: (phrase, id, row, start, windows).

    Windows that come after an equal one read together with them need no more comparing.
    They are NULL, and their runs have numbers of their own instead of the phrase.
    """
    most = SHARD

    def locate(batches):
        for batch in batches:
            ids, rows = (batch[c].to_numpy() for c in ("id", "row"))
            for a, _, hashes, sizes, first in _scan(batch["text"]):
                at, phrase = recurring_windows(hashes, sizes, first, bits.value, most)
                if not len(at):
                    continue
                text = np.searchsorted(first, at, side="right") - 1
                id_, row, start = ids[a + text], rows[a + text], at - first[text]
                window = words.hash_runs(hashes, WINDOW)[at].view(np.int64)
                late = _late_places(window, id_, row, start)
                new = np.ones(len(at), dtype=bool)
                new[1:] = (np.diff(at) != 1) | (np.diff(text) != 0) | (late[1:] != late[:-1]) | (~late[1:] & (phrase[1:] != phrase[:-1]))
                run = np.flatnonzero(new)
                own = words.mix(words.mix(id_[run].astype(np.uint64) + words.mix(row[run].astype(np.uint64))) + start[run].astype(np.uint64))
                runs = pa.ListArray.from_arrays(pa.array(np.append(run, len(at)).astype(np.int32)), pa.array(np.where(late, 0, window), mask=late))
                key = np.where(late[run], own, phrase[run]).view(np.int64)
                yield pa.RecordBatch.from_arrays([*[pa.array(c) for c in (key, id_[run], row[run], start[run])], runs], names=["phrase", "id", "row", "start", "windows"])

    return docs.mapInArrow(locate, "phrase long, id long, row long, start long, windows array<long>")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(id, row, starts) of all windows of ``docs`` (id, row, text) whose words also start earlier."""
    bits = docs.sparkSession.sparkContext.broadcast(phrase_filter(materialize(recurring_phrases(docs))))
    # Equal windows have the same phrase, so runs are shuffled whole and taken apart afterwards.
    runs = _windows(docs, bits).repartition("phrase").select("phrase", "id", "row", "start", F.posexplode("windows").alias("nth", "window"))
    found = runs.select("phrase", "window", "id", "row", (F.col("start") + F.col("nth")).alias("start"))
    place = F.struct("id", "row", "start")
    first = F.min(place).over(Window.partitionBy("phrase", "window"))
    return found.withColumn("first", first).where(F.col("window").isNull() | (place != F.col("first"))).groupBy("id", "row").agg(F.collect_list("start").alias("starts"))


def remove_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``words`` (their number), ``removed`` (their number) and ``kept_text``.

    A word is removed if a window of 20 words of its text covers it whose words
    also start earlier: in a smaller doc_id, or before it in the same text (NULL
    comes first; different texts of one doc_id have a fixed order of their own, and rows
    that repeat both doc_id and text count as one). ``kept_text`` is the text itself where
    nothing is removed, and else the kept words joined by spaces. NULL texts have no
    words. Columns of these names are replaced.
    """
    docs = words.with_row_key(docs.drop("words", "removed", "kept_text"))
    if docs.groupBy("id").agg((F.min("row") != F.max("row")).alias("several")).where("several").isEmpty():
        docs = docs.withColumn("row", F.lit(0).cast("long"))  # the id says it all, and zeros take no space in a shuffle
    starts = repeated_windows(docs.select("id", "row", "text"))

    @F.arrow_udf("struct<words: long, removed: long, kept_text: string>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, begin in zip(texts, starts):
            data, offsets = words.text_bytes(pa.array([text.as_py()], pa.string()))
            a, b, _ = words.find_words(data, offsets)
            if not begin.is_valid:
                out.append({"words": len(a), "removed": 0, "kept_text": text.as_py()})
                continue
            change = np.zeros(len(a) + 1, dtype=np.int64)
            begin = np.array(begin.as_py(), dtype=np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + WINDOW, -1)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            raw = data.tobytes()
            out.append({"words": len(a), "removed": len(a) - len(kept), "kept_text": b" ".join([raw[a[i] : b[i]] for i in kept]).decode()})
        return pa.array(out, pa.struct([("words", pa.int64()), ("removed", pa.int64()), ("kept_text", pa.string())]))

    joined = docs.join(starts, ["id", "row"], "left").withColumn("_cut", cut("text", "starts"))
    return joined.select(*[c for c in docs.columns if c not in ("id", "row")], "_cut.words", "_cut.removed", "_cut.kept_text")


def passage_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Remove repeated passages from all documents; return word counts and a digest of the kept words."""
    cut = remove_passages(spread(read_table(spark, tables, "documents")).select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return cut.select("doc_id", F.col("words").alias("n_words"), F.col("removed").alias("n_removed"), F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
