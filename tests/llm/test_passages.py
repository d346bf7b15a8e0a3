import hashlib
import random
import re

import pytest

from scriptorium.llm import passages, words


def brute(texts):
    """(words, removed, digest) of each text, with a plain set of windows."""
    seen, out = set(), {}
    for doc in sorted(texts, key=lambda d: (d is not None, d)):
        found = re.findall(r"[^\x20\x09-\x0D]+", texts[doc] or "")
        gone = set()
        for i in range(len(found) - 19):
            window = tuple(found[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(found) if i not in gone)
        out[doc] = len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    return out


@pytest.mark.parametrize("shard", [300_000, 1_000])
def test_all_documents(spark, sf001, monkeypatch, shard):
    monkeypatch.setattr(passages, "SHARD", shard)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    want = brute(texts)
    assert sum(n for _, n, _ in want.values()) > 1000
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passages.passage_digests(spark, sf001).collect()} == want


def test_texts_are_read_once_however_many_phrases_recur(spark, sf001, monkeypatch):
    docs = words.with_row_key(spark.read.parquet(f"{sf001}/documents.parquet")).select("id", "row", "text")
    want = {(r.id, r.row): sorted(r.starts) for r in passages.repeated_windows(docs).collect()}
    monkeypatch.setattr(passages, "SHARD", 100)
    monkeypatch.setattr(passages, "FILTER_BITS", 1)
    found = passages.repeated_windows(docs)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert {(r.id, r.row): sorted(r.starts) for r in found.collect()} == want


def test_digests_of_odd_ends(spark, tmp_path):
    shared = " ".join(f"v{i}" for i in range(25))
    texts = {1: "a \u0085", 2: "b \u2028", 3: " c\t", 4: f"{shared} \u0085", 5: f"\u2028 {shared} x \u2028 ", 6: None}
    spark.createDataFrame(list(texts.items()) * 2, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = passages.passage_digests(spark, str(tmp_path)).collect()
    assert len(rows) == 12 and {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == brute(texts)


def test_odd_rows(spark):
    rng = random.Random(4)
    shared = " ".join(f"w{rng.randrange(90)}" for _ in range(60))
    texts = {None: shared, 1: None, 2: "", 3: "a b " * 40_000, 4: f"start {shared}\n{shared} end", 5: " ".join(shared.split()[:19]), 6: " ".join(shared.split()[:20]), 7: "the " * 21}
    docs = spark.createDataFrame([(d, t, "x") for d, t in texts.items()], "doc_id long, text string, words string")
    got = {r.doc_id: (r.words, r.removed, hashlib.sha256(" ".join((r.kept_text or "").split()).encode()).hexdigest()) for r in passages.remove_passages(docs).collect()}
    assert got == brute(texts)
    assert passages.remove_passages(docs.limit(0)).count() == 0
