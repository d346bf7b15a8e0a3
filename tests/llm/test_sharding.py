import zlib
from collections import Counter, defaultdict

import pytest

from scriptorium.llm import sharding
from scriptorium.llm.sharding import assign_shards


def plain_ring(spark, shards):
    """The same nodes, searched place by place."""
    nodes = spark.range(shards * sharding.NODES).selectExpr(f"id % {shards} AS shard", f"pmod(xxhash64(cast(id % {shards} AS int), id div {shards}), {sharding.PLACES}) AS at").collect()
    held = defaultdict(set)
    for n in nodes:
        held[n.at].add(n.shard)
    return held


def check_slots(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[i]) for i in range(shards)]
    assert max(counts) - min(counts) <= 1 and set(slots) <= set(range(shards))


def test_all_documents(spark, sf001):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = sharding.sharded_documents(spark, sf001).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {d: (len(t) + 1, zlib.crc32(t)) for d, t in texts.items()}
    assert len(rows) == len(texts)
    check_slots(rows, 16)


def test_route_follows_the_ring(spark):
    held = plain_ring(spark, 5)
    routes = {r.place: r.route for r in sharding.ring(spark, 5).collect()}
    assert sorted(routes) == list(range(sharding.PLACES))
    for place in range(0, sharding.PLACES, 97):
        groups, seen, at = [], set(), place
        while len(seen) < 5:
            new = held[at % sharding.PLACES] - seen
            groups += [new] if new else []
            seen |= new
            at += 1
        got = iter(routes[place])
        assert [{next(got) for _ in g} for g in groups] == groups


def test_rows_stay_near_their_place_and_few_move(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "cast(id AS string) AS text")
    first = {r.place: r.route[0] for r in sharding.ring(spark, 16).collect()}
    places = {r.doc_id: r.place for r in docs.selectExpr("doc_id", f"pmod(xxhash64(doc_id), {sharding.PLACES}) AS place").collect()}
    before, after = ({r.doc_id: r.shard for r in assign_shards(docs, n).collect()} for n in (16, 17))
    at_home = sum(before[d] == first[places[d]] for d in before) / len(before)
    moved = sum(before[d] != after[d] and after[d] != 16 for d in before) / len(before)
    print("at home", at_home, "moved between old shards", moved)
    assert at_home > 0.9 and moved < 0.15


@pytest.mark.parametrize("ranked, repeats", [(5_000_000, 100_000), (50, 7)])
def test_odd_rows(spark, monkeypatch, ranked, repeats):
    monkeypatch.setattr(sharding, "RANKED", ranked)
    monkeypatch.setattr(sharding, "REPEATS", repeats)
    rows = [(None, f"t{i}", 1) for i in range(300)] + [(7, "same", 1)] * 200 + [(8, None, None), (9, "", 2), (10, "é" * 100_000, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = assign_shards(docs, 4).collect()
    want = Counter((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t, _ in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == want
    check_slots(got, 4)
    assert sorted(map(tuple, assign_shards(docs.repartition(7), 4).collect()), key=repr) == sorted(map(tuple, got), key=repr)
    assert assign_shards(docs.limit(0), 4).count() == 0
    assert len(assign_shards(docs.limit(2), 4).collect()) == 2


def test_plan_has_only_sql_functions(spark, sf001):
    plan = sharding.sharded_documents(spark, sf001)._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow", "ExistingRDD"))
