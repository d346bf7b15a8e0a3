import hashlib
import os

import pytest
import tiktoken

from scriptorium.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoding():
    return byte_bpe.Coder(byte_bpe.read_ranks(RANKS)).encoding


def test_round_trip_equals_tiktoken(spark, encoding):
    assert isinstance(encoding, tiktoken.Encoding)
    texts = [
        None, "", " ", "a", "It's 42  apples\n \n\tand  ", "tab\t x   y", "日本語 emoji 🎉🎉", "a\n b \n\nc\r\n d",
        "word, " * 20_000, "x" * 70_000, " " * 40_000 + "end", "ab 12 " * 6_000 + "\n" * 3_000 + "z's " * 10_000,
    ]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(8, texts[8], "other"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    assert len(got) == len(rows)
    for r in got:
        assert list(r.ids) == encoding.encode_ordinary(r.text or ""), r.doc_id
        assert bytes(r.decoded) == (r.text or "").encode()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).count() == 0


def test_digests_of_documents(spark, sf0001, encoding):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = byte_bpe.round_trip_digests(spark, sf0001).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = encoding.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
