"""Search in the titles of works: nearly equal ones, and the most relevant ones for a subject."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.text import keyword_tokens, slug_text, tokens, trim_spaces
from scriptorium.operators.joins import maybe_broadcast
from scriptorium.operators.keys import assign_keys
from scriptorium.schemas import SUBJECTS

K1, B = 1.2, 0.75
"""How soon repeats of a token stop counting, and how much long texts are held back."""


def _all_tokens(*columns: str) -> F.Column:
    """The tokens of all elements of text arrays; none for NULL."""
    texts = F.concat(*[F.coalesce(c, F.array().cast("array<string>")) for c in columns])
    return F.flatten(F.transform(F.filter(texts, lambda t: t.isNotNull()), tokens))


def _shared(size: F.Column) -> F.Column:
    """How many tokens a posting of a pair holds, by the size of its larger set; long sets have too many combinations."""
    return F.when(size <= 2, size).when(size <= 20, 3).when(size <= 60, 2).otherwise(1)


def _combinations(words: F.Column, n: int) -> F.Column:
    """Hashes of all ``n`` elements of an array that stand in its order."""
    after = lambda c, i: F.slice(c, i + 2, F.size(c))
    one = lambda c, *held: F.transform(c, lambda w: F.xxhash64(*held, w))
    two = lambda c, *held: F.flatten(F.transform(c, lambda w, i: one(after(c, i), *held, w)))
    three = lambda c: F.flatten(F.transform(c, lambda w, i: two(after(c, i), w)))
    return {1: one, 2: two, 3: three}[n](words)


def similar_titles(works: DataFrame) -> DataFrame:
    """(doi_a, doi_b, similarity): works under two DOIs with nearly equal titles and a common family name.

    Compared are the token sets of all versions of both works; the similarity, common
    tokens by all tokens, is 0.8 or more. The largest similarity of a pair counts.
    """
    named = F.filter("author", lambda a: trim_spaces(a["given"]).isNotNull() & (trim_spaces(a["family"]) != ""))
    families = F.array_sort(F.array_distinct(F.transform(named, lambda a: F.lower(trim_spaces(a["family"])))))
    versions = works.select(F.lower("doi").alias("doi"), F.array_sort(F.array_distinct(_all_tokens("title"))).alias("words"), families.alias("families"))
    versions = assign_keys(versions.where((F.size("words") > 0) & (F.size("families") > 0) & F.col("doi").isNotNull()).distinct(), "version")
    sets = lambda side: versions.select(F.col("version").alias(side), F.struct("doi", "words", "families").alias(f"of_{side}"))
    pairs = near_versions(versions).join(sets("a"), "a").join(sets("b"), "b").where("of_a.doi != of_b.doi AND arrays_overlap(of_a.families, of_b.families)")
    pairs = pairs.withColumn("both", F.size(F.array_intersect("of_a.words", "of_b.words"))).withColumn("any", F.size("of_a.words") + F.size("of_b.words") - F.col("both"))
    dois = [F.least("of_a.doi", "of_b.doi").alias("doi_a"), F.greatest("of_a.doi", "of_b.doi").alias("doi_b")]
    return pairs.where("5 * both >= 4 * any").groupBy(*dois).agg(F.max(F.col("both") / F.col("any")).alias("similarity"))


def near_versions(versions: DataFrame) -> DataFrame:
    """Distinct (a, b), a < b: all ``versions`` (version, words, families) with a similarity of 0.8, and few others.

    In any fixed order, the first three tokens that two such sets share are among the first
    of each, if "first" is a fifth of the set plus three. So versions are paired that share
    three of these and a family name. With rare tokens first, few others do, also where a
    field's titles are made of few words.
    """
    words = versions.select("version", F.explode("words").alias("word"))
    common, _ = maybe_broadcast(words.groupBy("word").agg(F.count("*").alias("n")))
    ordered = words.join(common, "word").groupBy("version").agg(F.array_sort(F.collect_list(F.struct("n", "word")))["word"].alias("rare"))
    size = F.size("rare")
    # The larger set of a pair is this one or up to a quarter larger.
    levels = ordered.select("version", "rare", F.explode(F.array_distinct(F.array(_shared(size), _shared(F.floor(size * 5 / 4).cast("int"))))).alias("n"))
    first = F.slice("rare", 1, size - F.ceil(size * 4 / 5).cast("int") + F.col("n"))
    held = F.when(F.col("n") == 3, _combinations(first, 3)).when(F.col("n") == 2, _combinations(first, 2)).otherwise(_combinations(first, 1))
    # One bit of 64 for each token. Sets differ in as many tokens as bits at least, and may do so in a quarter of the smaller one.
    bits = F.expr("aggregate(rare, 0L, (s, w) -> s | shiftleft(1L, CAST(pmod(xxhash64(w), 64) AS INT)))")
    posted = levels.select("version", size.alias("size"), bits.alias("bits"), F.col("n"), held.alias("held")).join(versions.select("version", "families"), "version")
    posted = posted.select("version", "size", "bits", "n", F.explode("families").alias("family"), "held")
    posted = posted.select("version", "size", "bits", F.explode(F.transform("held", lambda h: F.xxhash64("n", "family", h))).alias("key"))
    near = posted.alias("one").join(posted.alias("other"), "key")
    near = near.where("one.version < other.version AND 4 * bit_count(one.bits ^ other.bits) <= least(one.size, other.size)")
    return near.select(F.col("one.version").alias("a"), F.col("other.version").alias("b")).distinct()


def ranked_subject_search(works: DataFrame, searches: Sequence[str] = SUBJECTS) -> DataFrame:
    """(subject, doi, score, position): works holding any token of a search text, the most relevant first.

    Titles and journal names are searched together. Rare tokens count more, repeats of a
    token less and less, and works with few tokens more than those with many. Of several
    rows of a work, the one that holds a token most often counts.
    """
    rows = works.where("doi IS NOT NULL").select(F.lower("doi").alias("doi"), F.monotonically_increasing_id().alias("row"), _all_tokens("title", "container_title").alias("words"))
    per_row = rows.select("doi", "row", F.explode("words").alias("word")).groupBy("doi", "row", "word").agg(F.count("*").alias("f"))
    held = per_row.groupBy("doi", "word").agg(F.max("f").alias("f"))
    n_works = works.select(F.lower("doi")).where("doi IS NOT NULL").distinct().count()
    wanted = [(slug_text(s), w) for s in searches for w in sorted(set(keyword_tokens(s)))]
    asked = works.sparkSession.createDataFrame(wanted, "subject string, word string")
    # The length of a work and its searched tokens come from one pass.
    searched = F.col("word").isin(sorted({w for _, w in wanted}))
    per_work = held.groupBy("doi").agg(F.sum("f").alias("length"), F.collect_list(F.when(searched, F.struct("word", "f"))).alias("hits"))
    total = per_work.agg(F.sum("length")).first()[0] or 0
    hits = per_work.select("doi", "length", F.inline("hits"))
    holding = {r["word"]: r["count"] for r in hits.groupBy("word").count().collect()}  # one row for each searched token
    rarity = F.create_map(*[F.lit(x) for w in {w for _, w in wanted} for x in (w, _rarity(n_works, holding.get(w, 0)))])
    long = F.col("length") / F.lit(total / max(n_works, 1))
    score = rarity[F.col("word")] * (K1 + 1) * F.col("f") / (F.col("f") + K1 * (1 - B) + K1 * B * long)
    scored = hits.join(F.broadcast(asked), "word").groupBy("subject", "doi").agg(F.sum(score).alias("score"))
    # Positions run over all subjects; each subject starts again after those before it.
    placed = assign_keys(scored, "place", order_by=[F.col("subject"), F.desc("score"), F.col("doi")])
    starts = F.broadcast(placed.groupBy("subject").agg(F.min("place").alias("start")))
    return placed.join(starts, "subject").select("subject", "doi", "score", (F.col("place") - F.col("start") + 1).alias("position"))


def _rarity(n_works: int, holding: int) -> float:
    from math import log

    return log(1 + (n_works - holding + 0.5) / (holding + 0.5))
