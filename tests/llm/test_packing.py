import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scriptorium.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts, size=2048):
    """Every id lies in one piece, sequences have no gaps, and little is padded."""
    tokenizer = Tokenizer.from_file(PATH)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(texts)
    for doc, text in texts.items():
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [1], 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    padding = 0
    for rs in sequences.values():
        end = 0
        for r in sorted(rs, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= size
        padding += 0 if end & (end - 1) == 0 else size - end
    assert padding == 0


def test_odd_texts(spark):
    texts = {0: None, 1: "", 2: "  Two  words \n\t x", 3: "Wörter, l'été;  日本 " * 3000, 4: "<|endoftext|> end", 5: "x" * 5000, 6: 'It\'s "HERE", J\u030c. (A\u0301b!c)d;E9f\u0301 \u0130STANBUL I\u0307 We\'LL..go', None: "no id"}
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, start int")
    check(packing.pack(docs, PATH).collect(), texts)


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_all_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    check(packing.packed_documents(spark, sf001).collect(), texts)


def test_known_words_take_little_memory():
    known = packing.WordIds(open(PATH, encoding="utf-8").read())
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = pa.array([" ".join("".join(rng.choices(letters, k=6)) for _ in range(1000)) for _ in range(60)])  # made-up words
    tracemalloc.start()
    for _ in known.encode(texts, 1):
        pass
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 60 * 60_000


@pytest.mark.parametrize("room", [0, 2_000])
def test_words_beyond_the_remembered_ones(monkeypatch, room):
    monkeypatch.setattr(packing, "CACHED_IDS", room)
    tokenizer, known = Tokenizer.from_file(PATH), packing.WordIds(open(PATH, encoding="utf-8").read())
    texts = [f"Word{i} and {i * 7919} others, été." for i in range(3000)]
    for part in (texts[:400], texts, texts[::-1]):
        got = [np.frombuffer(ids, "<u4").tolist() for ids in known.encode(pa.array(part), 1)]
        assert got == [tokenizer.encode(t, add_special_tokens=False).ids + [1] for t in part]


def test_level_gives_least_sum_of_squares():
    rng, packer = random.Random(5), packing.Packer(32, max_open=40)
    for doc in range(3000):
        length = rng.randint(1, 31)
        before = packer.counts.copy()
        cost = {}
        for level in range(33 - length):
            if level == 0 or before[level]:
                after = before.copy()
                after[level] -= level > 0
                after[level + length] += level + length < 32
                cost[level] = int((after[1:32] ** 2).sum())
        assert cost[packer.best_level(length)] == min(cost.values())
        for window in packer.add(doc, b"abcd" * length):
            assert sum(len(ids) for _, _, ids, _ in window) == 4 * 32
