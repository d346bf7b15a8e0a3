import numpy as np

from scriptorium.llm import vector_dedup
from scriptorium.llm.components import components


def brute(ids, vectors, least=0.95):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= least
    np.fill_diagonal(near, False)
    label = ids.copy()
    while True:
        new = np.minimum(label, np.where(near, label, ids.max()).min(1))
        if (new == label).all():
            return near.sum(1), label
        label = new


def compare(rows, ids, vectors):
    links, label = brute(ids, vectors)
    got = {r.vec_id: r for r in rows}
    assert len(rows) == len(got) >= len(ids)
    assert [(got[i].n_links, got[i].component_id) for i in ids] == list(zip(links, label))
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)


def test_all_embeddings(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    data = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    compare(vector_dedup.linked_embeddings(spark, tables).collect(), np.array([r.vec_id for r in data]), np.array([r.embedding for r in data], dtype=float))


def test_dense_groups_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "PER_SHARD", 150)
    monkeypatch.setattr(vector_dedup, "NODES", 200)
    monkeypatch.setattr(vector_dedup, "SEARCHERS", 200)
    rng = np.random.default_rng(2)
    far = rng.standard_normal((600, 16))
    near = np.repeat(rng.standard_normal((3, 16)), [500, 20, 2], axis=0) + 0.06 * rng.standard_normal((522, 16))
    vectors = np.concatenate([far, near, np.repeat(near[:1], 300, axis=0)])
    ids = rng.permutation(len(vectors)).astype(np.int64)
    rows = [(int(i), v.tolist(), "x") for i, v in zip(ids, vectors)]
    odd = [(9001, None, ""), (9002, [0.0] * 16, ""), (9003, [float("nan")] * 16, ""), (9004, [None] * 16, "")]
    got = vector_dedup.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, links string")).collect()
    compare(got, ids, vectors)
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in got if r.vec_id > 9000} == {(i, 0, i, True) for i in range(9001, 9005)}


def test_every_link_of_a_large_dense_group(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "PER_SHARD", 100)
    rng = np.random.default_rng(4)
    group = rng.standard_normal(64) + 0.15 * rng.standard_normal((2000, 64))
    pairs = np.repeat(rng.standard_normal((500, 64)), 2, axis=0) + 0.22 * rng.standard_normal((1000, 64))
    vectors = np.concatenate([group, pairs])
    ids = rng.permutation(len(vectors)).astype(np.int64)
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    links, label = brute(ids, vectors)
    assert {(r.vec_id, r.n_links, r.component_id) for r in vector_dedup.link_vectors(table).collect()} == set(zip(ids.tolist(), links.tolist(), label.tolist()))


def test_repeated_rows(spark):
    rows = [(5, [1.0, 0.0]), (5, [1.0, 0.0]), (5, [0.0, 1.0]), (3, [0.0, 2.0]), (7, [1.0, 0.01]), (9, [-1.0, 0.0]), (9, None)]
    got = vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, got)) == [(3, 1, 3, True), (5, 3, 3, False), (5, 3, 3, False), (5, 3, 3, False), (7, 2, 3, False), (9, 0, 9, True), (9, 0, 9, True)]


def test_empty_table(spark):
    assert vector_dedup.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_long_chain(spark):
    rng = np.random.default_rng(1)
    order = rng.permutation(300).tolist()
    links = [(a, b) for a, b in zip(order, order[1:])] + [(1000, 1001), (1001, 1002), (1002, 1002)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(300)} | {1000: 1000, 1001: 1000, 1002: 1000}
