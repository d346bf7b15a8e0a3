import hashlib
import math

import numpy as np
import pytest

from scriptorium.llm import vector_codes
from scriptorium.llm.vector_codes import PARTS, Books


def brute(rows):
    """Rows (vec_id, vector, label) coded with plain integers: {vec_id: (code, error, label error)} and the digest."""
    kept = [(v, [math.floor(4096 * x) for x in e], g) for v, e, g in rows if e and all(x is not None and math.isfinite(x) for x in e)]
    width = len(kept[0][1]) // 8
    cut = lambda e: [e[p * width : (p + 1) * width] for p in range(8)]
    books = [[cut(e)[p] for _, e, _ in sorted(kept)[:16]] for p in range(8)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda x, book: min(range(len(book)), key=lambda i: (apart(x, book[i]), i))
    for _ in range(6):
        for p, book in enumerate(books):
            held = [[] for _ in book]
            for _, e, _ in kept:
                held[nearest(cut(e)[p], book)].append(cut(e)[p])
            books[p] = [[sum(c) // len(h) for c in zip(*h)] if h else b for h, b in zip(held, book)]
    out, labels = {}, {}
    for v, e, g in kept:
        codes = [nearest(x, book) for x, book in zip(cut(e), books)]
        error = sum(apart(x, book[c]) for x, book, c in zip(cut(e), books, codes))
        labels[g] = labels.get(g, 0) + error
        out[v] = ["".join(f"{c:02x}" for c in codes), error, g]
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return {v: (c, e, labels[g]) for v, (c, e, g) in out.items()}, hashlib.sha256(numbers.encode()).hexdigest()


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_all_embeddings(spark, data_dir, table):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{table}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    want, digest = brute(rows)
    got = vector_codes.embedding_codes(spark, f"{data_dir}/{table}").collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in got} == want
    assert {r.codebooks_sha256 for r in got} == {digest}
    assert len(got) == sum(r[1] is not None for r in rows)


def test_bounds_save_work_and_change_nothing():
    rng = np.random.default_rng(1)
    centres = rng.integers(-900, 900, (PARTS, 16, 4))
    whole = centres[np.arange(PARTS), rng.integers(0, 16, (3000, PARTS))] + rng.integers(-60, 60, (3000, PARTS, 4))
    history = [centres + rng.integers(-90, 90, centres.shape)]
    state = [np.zeros((3000, PARTS), k) for k in ("u1", "f8", "f8", "u1", "u1")]
    compared = []
    for _ in range(6):
        compared.append(Books(history).assign(whole, *state))
        apart = ((whole[:, :, None, :] - history[-1]) ** 2).sum(3)
        assert (state[0] == apart.argmin(2)).all()
        history.append(history[-1] + rng.integers(-9, 9, centres.shape))
    assert compared[0] == 3000 * PARTS and max(compared[1:]) < compared[0] / 4


def test_ties_and_repeats(spark, tmp_path):
    rows = [(i % 40, [float(i % 3)] * 8, None) for i in range(120)] + [(99, None, 1), (98, [], 1), (97, [float("nan")] * 8, 1), (96, [None] * 8, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    want, _ = brute([(v, e, g) for v, e, g in rows])
    got = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    assert len(got) == 120 and sum(r.error for r in got) == got[0].label_error
    assert {r.code for r in got} == {c for c, _, _ in want.values()}
    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert vector_codes.embedding_codes(spark, f"{tmp_path}/none").count() == 0


def test_too_large_components_fail(spark):
    table = spark.createDataFrame([(1, [1e30] * 8)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too large"):
        vector_codes.whole_vectors(table).count()
