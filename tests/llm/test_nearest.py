import numpy as np
import pytest

from scriptorium.llm import nearest
from scriptorium.llm.vectors import choose_pivots, usable_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(ids, vectors, query, k=10):
    score = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(1))
    order = [i for i in np.lexsort((ids, score)) if ids[i] != query][:k]
    return [(int(ids[i]), score[i]) for i in order]


@pytest.mark.parametrize("split", [None, (300, 3)])
def test_recall(spark, data_dir, monkeypatch, split):
    if split:
        monkeypatch.setattr(nearest, "POSTINGS", split[0])
        monkeypatch.setattr(nearest, "QUERIES", split[1])
    tables = f"{data_dir}/sf0.1"
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=np.float64)
    got = {}
    for r in nearest.nearest_embeddings(spark, tables).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == sorted(i for i in ids.tolist() if i % 100 == 0)
    right = 0
    for q, found in got.items():
        want = dict(brute(ids, vectors, q))
        assert len(found) == 10 and found == sorted(found, key=lambda x: (x[1], x[0]))
        right += sum(v in want for v, _ in found)
        assert all(s == want[v] for v, s in found if v in want)
    print("recall", right / 10 / len(got))
    assert right / 10 / len(got) >= 0.9


def test_recall_beside_many_near_copies(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((9000, 64))
    hot = np.arange(len(vectors)) % 3 > 0
    vectors[hot] = vectors[1] + 0.2 * rng.standard_normal((hot.sum(), 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    table = usable_vectors(spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, score string"))
    assert (choose_pivots(table, nearest.PIVOTS) @ vectors[1] > 0.8).sum() <= 8
    rows = nearest.search(table, table.where("vec_id % 100 = 0")).collect()
    for near_copies in (True, False):
        queries = [i for i in range(0, len(vectors), 100) if hot[i] == near_copies]
        want = {(q, v) for q in queries for v, _ in brute(ids, vectors, q)}
        recall = len(want & {(r.query_id, r.vec_id) for r in rows}) / len(want)
        print("recall", near_copies, recall)
        assert recall >= 0.9


def test_odd_vectors(spark):
    same = [(i, [1.0, 2.0], "") for i in range(300, 0, -1)]
    odd = [(500, None, ""), (600, [0.0, 0.0], ""), (700, [float("nan"), 1.0], ""), (800, [None, 1.0], ""), (900, [float("inf"), 1.0], None), (None, [1.0, 1.0], "")]
    vectors = usable_vectors(spark.createDataFrame(same + odd, SCHEMA))
    rows = nearest.search(vectors, vectors.where("vec_id % 100 = 0")).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in rows) == [(q, i, i) for q in (100, 200, 300) for i in range(1, 11)]
    few = usable_vectors(spark.createDataFrame([(0, [1.0], ""), (1, [3.0], "")], SCHEMA))
    assert [(r.query_id, r.vec_id, r.score) for r in nearest.search(few, few.where("vec_id = 0")).collect()] == [(0, 1, 2.0)]
    assert nearest.search(few.limit(0), few.limit(0)).count() == 0
