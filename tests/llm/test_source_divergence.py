import re
from collections import Counter, defaultdict

import pytest

from scriptorium.llm import source_divergence


def brute(docs):
    """The audit of (text, lang, source) rows with dense shares and plain integers."""
    lower = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s)
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
        counts[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    out = set()
    for lang in held:
        kept = sorted(t for t, n in held[lang].items() if n >= 10)
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        total = sum(groups.values(), Counter())
        shares = {}
        for s, c in [*groups.items(), (None, total)]:
            n = sum(c[t] for t in kept)
            shares[s] = {t: 1 + 1_000_000_000 * (c[t] + 2) // (n + 2 * len(kept)) for t in kept}
        for s in groups:
            pairs = [(-sum(apart(shares[s][t], shares[o][t]) for t in kept), o) for o in groups if o != s]
            typical = [(-apart(shares[s][t], shares[None][t]), t.encode()) for t in kept if groups[s][t] and shares[s][t] > shares[None][t]]
            out |= {(lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(sorted(pairs, key=lambda x: (x[0], x[1].encode())), 1)}
            out |= {(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(sorted(typical)[:10], 1)}
    return out


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_all_documents(spark, data_dir, table):
    docs = spark.read.parquet(f"{data_dir}/{table}/documents.parquet").select("text", "lang", "source").collect()
    got = [tuple(r) for r in source_divergence.source_audit(spark, f"{data_dir}/{table}").collect()]
    assert len(got) == len(set(got)) and set(got) == brute(docs)


def test_odd_rows(spark, tmp_path):
    docs = [("Éa b-b É", "x", "s1")] * 12 + [("b c", "x", "s2"), (None, "x", None), ("", "x", "s3"), ("İK ſ 😀a", "x", "s2"), ("long " * 50_000, "x", "s4")]
    docs += [("a b", None, "s1")] * 5 + [(f"t{i}", "y", f"s{i % 2}") for i in range(12)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, term int")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    assert {tuple(r) for r in source_divergence.source_audit(spark, str(tmp_path)).collect()} == brute(docs)
    table.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert source_divergence.source_audit(spark, f"{tmp_path}/none").count() == 0


def test_large_counts_stay_exact(spark):
    n, total = 9_000_000_000_000_001, 9_000_000_000_000_007
    row = spark.range(1).select(source_divergence._share(source_divergence.F.lit(n), source_divergence.F.lit(total), source_divergence.F.lit(3))).first()
    assert row[0] == 1 + 1_000_000_000 * (n + 2) // (total + 6)


def test_only_a_to_z_get_small_letters(spark):
    table = spark.createDataFrame([("One TWO [x]",), ("\u00c9t\u00e9 \u00c9A",), (None,), ("",), ("K\u212a \u0130I",)], "text string")
    rows = table.select(source_divergence.terms(source_divergence.F.col("text")).alias("terms")).collect()
    assert [[t for t in r.terms or [] if t] for r in rows] == [["one", "two", "x"], ["\u00c9t\u00e9", "\u00c9a"], [], [], ["k\u212a", "\u0130i"]]
