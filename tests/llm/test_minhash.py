import random
import re
from collections import Counter, defaultdict
from math import log

import numpy as np
import pyarrow as pa
import pytest

from scriptorium.llm import minhash


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))] if found else []
    return {s: 1 + log(n) for s, n in Counter(runs).items()}


def similarity(x, y):
    kinds = Counter((x.get(j, 0), y.get(j, 0)) for j in x.keys() | y.keys()).items()
    return sum(n / sum(m * max(p / v, q / w) for (p, q), m in kinds) for (v, w), n in kinds if v and w)


def brute(texts):
    """Groups by comparing every two texts that share a shingle."""
    sets = {d: shingles(t) for d, t in texts.items()}
    having = defaultdict(list)
    for d, s in sets.items():
        for x in s:
            having[x].append(d)
    group = {d: d for d in texts}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a, b in {(a, b) for ds in having.values() for a in ds for b in ds if a < b}:
        if root(a) != root(b) and len(sets[a].keys() & sets[b].keys()) >= 0.5 * max(len(sets[a]), len(sets[b])) and similarity(sets[a], sets[b]) >= 0.8:
            group[max(root(a), root(b))] = min(root(a), root(b))
    return {d: root(d) for d in texts}


def test_signatures_estimate_similarity():
    rng = random.Random(3)
    base = [rng.choice(["a", "b", "c", "dd", "eee"]) for _ in range(400)]
    texts = [" ".join(base), " ".join(base[:300] + base[:100]), " ".join(base[40:]), "one two"]
    s, w, bounds, _ = minhash.weighted_shingles(pa.array(texts))
    found = minhash.signatures(s, w, bounds)
    for i in range(4):
        for j in range(4):
            exact = similarity(shingles(texts[i]), shingles(texts[j]))
            (p, q), (r, t) = bounds[i : i + 2], bounds[j : j + 2]
            assert minhash.probability_jaccard(s[p:q], w[p:q], s[r:t], w[r:t]) == pytest.approx(exact)
            assert abs(np.mean(found[i] == found[j]) - exact) < 0.15


def test_documents_against_brute_force(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    want = brute(texts)
    got = {r.doc_id: r.class_id for r in minhash.duplicate_documents(spark, sf001).collect()}
    assert len(set(want.values())) < len(want) - 50
    assert got == want


def test_large_group_and_odd_rows(spark):
    # Made-up texts: 150 near copies of one text, some of which are too far from the first one.
    rng = random.Random(8)
    base = [f"w{rng.randrange(500)}" for _ in range(200)]
    texts = {}
    for d in range(10, 160):
        edited = list(base)
        for _ in range(rng.randrange(6)):
            edited[rng.randrange(200)] = f"x{rng.randrange(10**6)}"
        texts[d] = " ".join(edited)
    texts |= {1: None, 2: "", 3: " \n", 4: "one two", 5: "one\ttwo", 6: "same " * 30_000, 7: "same " * 30_000, 8: "one"}
    rows = [(d, t, 1) for d, t in texts.items()] + [(None, "one two", None), (4, "one two", 1)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, key int")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.class_id for r in got if r.doc_id} == brute(texts)
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
