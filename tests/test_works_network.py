"""Citations, similar titles, people and ranked searches against plain-Python versions, on whole tables and odd rows."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from scriptorium.operators import citations
from scriptorium.operators.citations import citation_rank
from scriptorium.operators.graph import linked_groups
from scriptorium.operators.people import _citing_namesakes, author_identities
from scriptorium.operators.titles import near_versions, ranked_subject_search, similar_titles
from scriptorium.schemas import WORK
from scriptorium.session import materialize
from scriptorium.tables import read_table


def author(given, family, orcid=None, org=None):
    return {"orcid": orcid, "affiliation": org and [{"name": org}], "family": family, "given": given}


def work(doi, title=None, authors=None, cites=None, journal=None):
    empty = dict.fromkeys(WORK.names)
    return empty | {"doi": doi, "title": title, "author": authors, "reference": cites and [{"doi": c} for c in cites], "container_title": journal}


# Made-up works for these tests: repeated rows, letter cases, NULLs, self-citations, a cycle, namesakes.
MADE_UP = [
    work("A", ["On the, Tides of trade"], [author("Ann", "Lee", "https://orcid.example/0-1", "Uni X"), author("Bo", "Ray", None, "Lab")], ["b", "B", "a", None, "zz"]),
    work("a", ["tides on the of TRADE"], [author("ann ", "LEE", "0-1"), None, author(None, "Ray")], ["c"]),
    work("b", ["Trade of the tides"], [author("Ann", "Lee", None, None), author("Bo", "Ray", None, "lab")], ["a"], ["Economics of Economics"]),
    work("c", None, None, None, ["Information Technology", None]),
    work("d", [], [author("Ann", "Lee", None, "Uni Y"), author("", "", None, "Lab")], []),
    work("e", ["Économie — economics"], [author("Bo", "Ray", "", "Other"), author("Cy", "Lee", "x/", "uni x")], None),
    work("f", ["one two three four five"], [author("Q", "Lee")], None),
    work("g", ["five four three two one six"], [author("R", "lee")], None),
]


@pytest.fixture(params=["sf0.01", "odd", "made up"])
def works(request, spark, data_dir):
    if request.param == "made up":
        return spark.createDataFrame(MADE_UP * 2, WORK)
    return read_table(spark, f"{data_dir}/{request.param}", "works")


def rows_of(works):
    return [r.asDict(recursive=True) for r in works.collect() if r["doi"] is not None]


def words(texts):
    return [t for text in texts or [] if text is not None for t in re.split(r"[\W_]+", text.lower()) if t]


def staged(row):
    """(given, family, organization, ORCID) of a row's named authors, trimmed."""
    trim = lambda s: s and s.strip(" ")
    for a in row["author"] or []:
        if a and a["given"] is not None and a["family"] is not None:
            org = a["affiliation"][0] if a["affiliation"] else None
            yield trim(a["given"]), trim(a["family"]), trim(org and org["name"]), trim(a["orcid"])


def cited(rows):
    return {(r["doi"].lower(), c["doi"].lower()) for r in rows for c in r["reference"] or [] if c and c["doi"] is not None}


def test_citation_rank(works):
    rows = rows_of(works)
    index = {d: i for i, d in enumerate(sorted({r["doi"].lower() for r in rows}))}
    links = {(index[a], index[b]) for a, b in cited(rows) if a != b and a in index and b in index}
    n = len(index)
    out = Counter(a for a, _ in links)
    step = np.zeros((n, n))
    for a, b in links:
        step[b, a] = 1 / out[a]
    step[:, [i for i in range(n) if i not in out]] = 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    got = {r["doi"]: (r["n_cited_by"], r["rank"]) for r in citation_rank(works).collect()}
    times = Counter(b for _, b in links)
    assert {d: c for d, (c, _) in got.items()} == {d: times[i] for d, i in index.items()}
    assert all(abs(got[d][1] / exact[i] - 1) < 1e-3 for d, i in index.items())
    assert abs(sum(r for _, r in got.values()) - 1) < 1e-9


def test_similar_titles(works):
    versions = defaultdict(set)
    for r in rows_of(works):
        families = frozenset(f.lower() for _, f, _, _ in staged(r) if f)
        if families and words(r["title"]):
            versions[r["doi"].lower()].add((frozenset(words(r["title"])), families))
    want = {}
    for (a, va), (b, vb) in itertools.combinations(sorted(versions.items()), 2):
        near = [len(s & t) / len(s | t) for s, f in va for t, g in vb if f & g]
        if near and max(near) >= 0.8:
            want[a, b] = max(near)
    got = {(r["doi_a"], r["doi_b"]): r["similarity"] for r in similar_titles(works).collect()}
    assert got == want and want


def test_author_identities(works):
    rows = rows_of(works)
    entries = {}
    for r in rows:
        for given, family, org, orcid in staged(r):
            key = r["doi"].lower(), given, family, orcid
            entries[key] = min(filter(lambda o: o is not None, (entries.get(key), org)), default=None)
    plain = lambda s: s.lower() if s else None
    orcid_of = {k: plain((k[3] or "").rsplit("/", 1)[-1]) for k in entries}
    parent = {k: k for k in entries}

    def find(k):
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    cites, by_orcid, by_name = cited(rows), defaultdict(list), defaultdict(list)
    for k in entries:
        if orcid_of[k]:
            by_orcid[orcid_of[k]].append(k)
        if k[1] and k[2]:
            by_name[plain(k[1]), plain(k[2])].append(k)
    for same in by_orcid.values():
        for k in same:
            parent[find(k)] = find(same[0])
    for same in by_name.values():
        for a, b in itertools.combinations(same, 2):
            place = entries[a] and entries[b] and plain(entries[a]) == plain(entries[b])
            if not (orcid_of[a] and orcid_of[b]) and (place or (a[0], b[0]) in cites or (b[0], a[0]) in cites):
                parent[find(a)] = find(b)
    people = defaultdict(set)
    for k in entries:
        people[find(k)].add(k)
    want = {frozenset(p): (len({k[0] for k in p}), len({orcid_of[k] for k in p} - {None})) for p in people.values()}
    found, got = author_identities(works).collect(), defaultdict(list)
    for r in found:
        got[r["person_id"], r["n_works"], r["n_orcids"]].append((r["doi"], r["given_name"], r["family_name"], r["orc_id"]))
    assert {frozenset(p): (w, o) for (_, w, o), p in got.items()} == want
    assert len(found) == len(entries) and len(got) == len(want)


def test_ranked_subject_search(works):
    held = defaultdict(Counter)
    for r in rows_of(works):
        held[r["doi"].lower()] |= Counter(words(r["title"]) + words(r["container_title"]))
    n, mean = len(held), sum(sum(c.values()) for c in held.values()) / len(held)
    want = {}
    for subject in ("economics", "information technology", "philosophy"):
        for t in subject.split():
            having = sum(t in c for c in held.values())
            for doi, c in held.items():
                if t in c:
                    score = math.log(1 + (n - having + 0.5) / (having + 0.5)) * 2.2 * c[t] / (c[t] + 0.3 + 0.9 * sum(c.values()) / mean)
                    key = subject.replace(" ", "_"), doi
                    want[key] = want.get(key, 0) + score
    rows = ranked_subject_search(works).collect()
    assert {(r["subject"], r["doi"]): round(r["score"], 9) for r in rows} == {k: round(s, 9) for k, s in want.items()}
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r["subject"], r["position"])), key=lambda r: r["subject"]):
        group = list(group)
        assert [r["position"] for r in group] == list(range(1, len(group) + 1))
        assert all(a["score"] >= b["score"] - 1e-9 for a, b in itertools.pairwise(group))


def test_no_works_give_no_rows(spark):
    none = spark.createDataFrame([], WORK)
    for query in (citation_rank, similar_titles, author_identities, ranked_subject_search):
        assert query(none).count() == 0


def test_linked_groups(spark):
    rng = np.random.default_rng(5)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + rng.integers(200, 400, (150, 2)).tolist()
    parent = {}
    find = lambda k: k if parent.setdefault(k, k) == k else find(parent[k])
    for a, b in links:
        if a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    got = [tuple(r) for r in linked_groups(spark.createDataFrame([tuple(map(int, x)) for x in links], "a long, b long")).collect()]
    assert dict(got) == {k: find(k) for k in parent} and len(got) == len(parent)


def test_titles_of_few_words_are_rarely_compared(spark):
    """Nearly equal sets are all found, of any size, and few others, though every title uses the same 40 words."""
    rng = random.Random(3)
    sets = [set(rng.sample(range(40), rng.choice([1, 2, 3, 4, 5, 8, 10, 15, 24, 25, 30]))) for _ in range(500)]
    sets += [s ^ set(rng.sample(range(40), 1 + len(s) // 12)) or {1} for s in sets]
    rows = [(i, sorted(f"w{w}" for w in s), ["lee", f"f{i}"]) for i, s in enumerate(sets)]
    near = {tuple(r) for r in near_versions(spark.createDataFrame(rows, "version long, words array<string>, families array<string>")).collect()}
    wanted = {(i, j) for i, j in itertools.combinations(range(len(sets)), 2) if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])}
    assert wanted <= near and len(near) < len(sets) ** 2 / 2 / 100


def test_citations_without_a_common_name_are_left_out(spark):
    works = spark.createDataFrame([work("A", cites=["b", "C", None]), work("b", cites=["c"]), work("c")], WORK)
    named = spark.createDataFrame([("a", 1, "ann", "lee"), ("b", 2, "bo", "ray"), ("c", 3, "cy", "fox"), ("c", 4, "ann", "lee")], "doi string, entry long, given string, family string")
    assert [tuple(r) for r in _citing_namesakes(works, named).collect()] == [("a", "c")]


def test_links_are_not_shuffled_in_every_step_of_a_ranking(spark, monkeypatch):
    plans = []
    keep = lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or materialize(df)
    monkeypatch.setattr(citations, "materialize", keep)
    citation_rank(spark.createDataFrame(MADE_UP, WORK))
    steps = [p for p in plans if "growth" in p]
    assert steps
    for plan in steps:  # the links are read where they were put, and go to the join without an exchange
        above = plan[: plan.index("InMemoryTableScan")].splitlines()
        node = next(x for x in reversed(above[:-1]) if not re.search("Filter|Project|ColumnarToRow|Sort ", x))
        assert "Join" in node or "BroadcastExchange" in node, plan
