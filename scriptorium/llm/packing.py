"""Pack tokenised documents into fixed-length training sequences with little padding.

Each task packs the documents of its own partition online, so no row moves.
Full windows are cut from a long document; the rest goes to the fill level that
minimises the sum of squared counts of partly filled windows, which keeps every
level in stock for later documents of any length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from scriptorium.llm import words
from scriptorium.session import spread
from scriptorium.tables import read_table

#: Id that closes each document.
END_ID = 1

#: Ids of different words that a task remembers, and words that are encoded at a time.
CACHED_IDS, ENCODED = 3_000_000, 1_000

#: Partly filled windows that a task holds; beyond that it joins their contents.
MAX_OPEN = 2_048

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


LETTER, MARK = np.zeros((2, 256), dtype=bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
MARK[list(b',.;:!?()"')] = True


def _plain_parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with small letters, and their parts as ``words.find_words`` gives words.

    Words are cut between letters and common marks, as the vocabulary does, so that fewer
    different ones remain. A letter before a character beyond ASCII keeps its case: the two
    can form one character that has no small form.
    """
    large = (data >= 65) & (data <= 90) & (np.append(data[1:], 0) < 128)
    data = data + 32 * large.astype(np.uint8)
    starts, ends, _ = words.find_words(data, offsets)
    letter, mark = LETTER[data], MARK[data]
    cut = np.zeros((2, len(data) + 1), dtype=bool)
    cut[:, 1:-1] = letter[:-1] & mark[1:] | mark[:-1] & letter[1:]
    cut[0, starts] = cut[1, ends] = True
    starts, ends = map(np.flatnonzero, cut)
    return data, starts, ends, np.searchsorted(starts, offsets)


class WordIds:
    """Token ids by word hash, for a vocabulary that drops white space and letter case.

    Each different word is encoded once. What is known lies in a few arrays, as one
    object for each word would take ten times their memory.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and threads hold memory of their own
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        #: Ascending word hashes, where the ids of each word begin and how many there are, and all ids.
        self.known = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u4")

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[bytes]:
        """The ids of each text and ``end_id``, as little-endian 32-bit bytes."""
        data, offsets = words.text_bytes(texts)
        end = np.array([end_id], dtype="<u4").tobytes()
        for a, b in words.slices(offsets, words.BLOCK):
            part, starts, ends, first = _plain_parts(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            different, where, which = np.unique(words.hash_words(part, starts, ends), return_index=True, return_inverse=True)
            hashes, begins, lengths, ids = self._learn(different, part, starts[where], ends[where])
            at = np.searchsorted(hashes, different)[which]
            begins, n = begins[at], lengths[at]
            placed = np.append(0, np.cumsum(n))
            # Position k of the result comes from the ids of its word, as far in as it is into the word.
            flat = ids[np.repeat(begins - placed[:-1], n) + np.arange(placed[-1])]
            for i, j in zip(placed[first[:-1]], placed[first[1:]]):
                yield flat[i:j].tobytes() + end

    def _learn(self, different: np.ndarray, part: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple:
        """``known`` with the given words; they are remembered while there is room."""
        hashes, begins, lengths, ids = self.known
        new = np.flatnonzero(~np.isin(different, hashes, assume_unique=True))
        if not len(new):
            return self.known
        data, model, found = part.tobytes(), self.tokenizer.model, array("I")
        first, n = np.zeros((2, len(new)), np.int64)
        others = []
        for i, (a, b) in enumerate(zip(starts[new].tolist(), ends[new].tolist())):
            text = data[a:b]
            if text.isalpha():  # one part of small letters a to z, which only the merges can change
                first[i] = len(found)
                found.extend([token.id for token in model.tokenize(text.decode())])
                n[i] = len(found) - first[i]
            else:
                others.append((i, text.decode()))
        for at in range(0, len(others), ENCODED):
            some = others[at : at + ENCODED]
            for (i, _), encoded in zip(some, self.tokenizer.encode_batch_fast([text for _, text in some], add_special_tokens=False)):
                first[i] = len(found)
                found.extend(encoded.ids)
                n[i] = len(found) - first[i]
        hashes = np.append(hashes, different[new])
        order = np.argsort(hashes, kind="stable")
        both = hashes[order], np.append(begins, first + len(ids))[order], np.append(lengths, n)[order], np.append(ids, np.frombuffer(found, "<u4"))
        if len(both[3]) <= CACHED_IDS:
            self.known = both
        return both


class Packer:
    """Places documents into windows of ``size`` ids; yields (sequence number, pieces) when one is done.

    A piece is (document, start, ids as bytes, ids of the document).
    """

    def __init__(self, size: int, max_open: int = MAX_OPEN):
        self.size, self.max_open = size, max_open
        self.counts = np.zeros(size + 1, dtype=np.int64)  # partly filled windows at each level
        self.windows: list[list[list]] = [[] for _ in range(size + 1)]
        self.n_open = 0

    def add(self, doc, ids: bytes) -> Iterator[list]:
        total = len(ids) // 4
        rest = total % self.size
        for start in range(0, total - rest, self.size):
            yield [(doc, start, ids[4 * start : 4 * (start + self.size)], total)]
        if rest:
            piece = (doc, total - rest, ids[4 * (total - rest) :], total)
            level = self.best_level(rest)
            window = self._take(level) if level else []
            window.append(piece)
            if level + rest == self.size:
                yield window
            else:
                self._put(level + rest, window)
            if self.n_open > self.max_open:
                yield from self._join()

    def best_level(self, length: int) -> int:
        """The level that gives the least sum of squares; 0 is a new window, and ties go to the fullest."""
        counts, top = self.counts, self.size - length
        change = 2 * (counts[length:] - counts[: top + 1]) + 2
        change[0] = 2 * counts[length] + 1
        change[top] = 1 - 2 * counts[top] if top else 0
        change[1:][counts[1 : top + 1] == 0] = np.iinfo(np.int64).max
        return int(top - np.argmin(change[::-1]))

    def finish(self) -> Iterator[list]:
        """Join what is left; the last window is cut at powers of two, which need no padding."""
        yield from self._join()
        for level in np.flatnonzero(self.counts):
            pieces = self._take(int(level))
            for bit in reversed(range(int(level).bit_length())):
                if level >> bit & 1:
                    head, pieces = _split(pieces, 1 << bit)
                    yield head

    def _put(self, level: int, window: list) -> None:
        self.windows[level].append(window)
        self.counts[level] += 1
        self.n_open += 1

    def _take(self, level: int) -> list:
        self.counts[level] -= 1
        self.n_open -= 1
        return self.windows[level].pop()

    def _join(self) -> Iterator[list]:
        """Lay the contents of all open windows end to end and cut them into full ones."""
        held, length = [], 0
        for level in np.flatnonzero(self.counts):
            while self.counts[level]:
                held += self._take(int(level))
                length += int(level)
                if length >= self.size:
                    full, held = _split(held, self.size)
                    length -= self.size
                    yield full
        if length:
            self._put(length, held)


def _split(pieces: list, length: int) -> tuple[list, list]:
    """The first ``length`` ids of consecutive pieces, and the rest."""
    head: list = []
    for k, (doc, start, ids, total) in enumerate(pieces):
        n = len(ids) // 4
        if n > length:
            cut = [(doc, start, ids[: 4 * length], total)] if length else []
            return head + cut, [(doc, start + length, ids[4 * length :], total), *pieces[k + 1 :]]
        head.append(pieces[k])
        length -= n
    return head, []


def pack(docs: DataFrame, tokenizer_path: str, *, size: int = 2048, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents (``doc_id``, ``text``) and their places in sequences.

    Every id lies in one piece. A NULL or empty text is its end id alone. NULL
    and repeated doc_ids are packed like any others, row by row; other columns
    are ignored. Each task leaves fewer than ``size`` ids for sequences shorter than
    ``size``, whose lengths are powers of two.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file of a few MB

    def place(batches):
        known, packer = WordIds(tokenizer.value), Packer(size)
        number = TaskContext.get().partitionId() << 40

        def rows(sequences):
            nonlocal number
            for pieces in sequences:
                offset = 0
                for doc, start, ids, total in pieces:
                    yield doc, start, len(ids) // 4, zlib.crc32(ids), total, number, offset
                    offset += len(ids) // 4
                number += 1

        for batch in batches:
            found = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), known.encode(batch["text"], end_id)):
                found += rows(packer.add(doc, ids))
            yield _batch(found)
        yield _batch(list(rows(packer.finish())))

    return docs.select("doc_id", "text").mapInArrow(place, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PIECES.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def packed_documents(spark: SparkSession, tables: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(spread(read_table(spark, tables, "documents")), path)
