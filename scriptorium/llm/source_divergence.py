"""How far the sources of each language differ in their choice of terms.

Each language gets a vocabulary of its terms that are not rare, and each document a
sparse vector of exact counts over it. Summed up by source, the vectors give smoothed
term shares, which are compared between sources, and between a source and its language.

Only occurring terms are stored. Terms that a source lacks all have the same share, so
a pair of sources needs just the terms of both, and counts of how often each number
occurs in one of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptorium.session import run_dir
from scriptorium.tables import read_table

#: Documents of a language that a term must occur in; terms reported for each source.
MIN_DOCS, TOP = 10, 10

#: Shares are whole numbers: this many parts make up one.
UNIT = 1_000_000_000

#: A letter A-Z or a-z, or any character beyond ASCII.
NO_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text: Column) -> Column:
    """The terms of a text in order; only A-Z are lower-cased. Empty ones can stand at both ends."""
    upper = "".join(map(chr, range(65, 91)))
    # As long in bytes as in characters: nothing beyond ASCII, so that the much faster lower() changes A-Z alone.
    small = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
    return F.split(small, NO_TERM)


def source_counts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts (lang, source, term, n) of kept terms, and groups (lang, source, v, total).

    ``v`` is the number of kept terms of the language and ``total`` the sum of the group's
    counts. Every language and source that occur together make a group, also without terms.
    NULL text, language or source count as ''. Repeated rows are documents of their own.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "terms")
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    docs.groupBy("lang", "source").agg(F.count("*").alias("docs")).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    # The empty term is part of every document, so that a vocabulary is never empty.
    ended = docs.select("lang", "source", F.array_append(terms(F.col("text")), F.lit("")).alias("terms"))
    found = [spark.createDataFrame([], "lang string, source string, term string, n bigint")]
    for i, r in enumerate(groups.groupBy("lang").agg(F.sum("docs").alias("docs")).orderBy("lang").collect()):  # one row for each language
        if r.docs < MIN_DOCS:
            continue
        own = ended.where(F.col("lang") == r.lang)
        model = CountVectorizer(inputCol="terms", outputCol="counts", minDF=MIN_DOCS, vocabSize=2**31 - 1).fit(own)
        model.write().save(f"{folder}/vocabulary/{i}")
        words = spark.read.parquet(f"{folder}/vocabulary/{i}/data").select(F.posexplode("vocabulary").alias("index", "term"))
        vector = F.unwrap_udt("counts")
        entries = model.transform(own).select("source", F.inline(F.arrays_zip(vector["indices"].alias("index"), vector["values"].alias("n"))))
        sums = entries.groupBy("source", "index").agg(F.sum(F.col("n").cast("long")).alias("n"))
        found.append(sums.join(words.where("term != ''"), "index").select(F.lit(r.lang).alias("lang"), "source", "term", "n"))
    reduce(DataFrame.union, found).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    kept = counts.groupBy("lang").agg(F.countDistinct("term").alias("v"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sized = groups.join(kept, "lang", "left").join(totals, ["lang", "source"], "left")
    return counts, sized.select("lang", "source", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("v", "total")])


def _share(n: Column | int, total: Column | str, v: Column | str) -> Column:
    """1 + floor(UNIT * (n + 2) / (total + 2 v)), exactly, also for very large counts; 1 without terms."""
    n, total, v = [c if isinstance(c, Column) else F.lit(c) if isinstance(c, int) else F.col(c) for c in (n, total, v)]
    whole = F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (n + 2).cast("decimal(19,0)"), F.greatest(total + 2 * v, F.lit(1)).cast("decimal(20,0)"))
    return whole + 1


def _apart(p: Column | str, q: Column | str) -> Column:
    """floor((p - q)^2 / (p + q))"""
    p, q = [F.col(c) if isinstance(c, str) else c for c in (p, q)]
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each two sources of a language, in both orders."""
    groups = groups.withColumn("none", _share(0, "total", "v"))
    shares = counts.join(F.broadcast(groups), ["lang", "source"]).withColumn("p", _share(F.col("n"), "total", "v"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"))
    two = groups.select("lang", "source", "v", "none").join(F.broadcast(other), "lang").where("source != item")
    absent = _apart("none", "item_none")
    base = two.select("lang", "source", "item", (F.col("v") * absent).alias("value"))
    # Terms of one source, as if the other one had none of them; equal shares are taken together.
    equal = shares.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("times"))
    single = equal.join(F.broadcast(other), "lang").where("source != item").select("lang", "source", "item", (F.col("times") * (_apart("p", "item_none") - absent)).alias("value"))
    mirrored = single.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    # Terms of both sources: what that got wrong.
    theirs = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("none").alias("item_none"))
    common = shares.join(theirs, ["lang", "term"]).where("source < item")
    change = _apart("p", "q") - _apart("p", "item_none") - _apart("none", "q") + absent
    common = common.groupBy("lang", "source", "item").agg(F.sum(change).alias("value"))
    both = common.union(common.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    return base.union(single).union(mirrored).union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def typical_terms(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for terms with a greater share in a source than in its language."""
    whole = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    in_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    rows = counts.join(in_lang, ["lang", "term"]).join(F.broadcast(groups.join(whole, "lang")), ["lang", "source"])
    rows = rows.withColumn("p", _share(F.col("n"), "total", "v")).withColumn("q", _share(F.col("lang_n"), "lang_total", "v"))
    return rows.where("p > q").select("lang", "source", F.col("term").alias("item"), _apart("p", "q").alias("value"))


def source_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every source of all documents against the others of its language, and its ten most typical terms."""
    counts, groups = source_counts(read_table(spark, tables, "documents"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(source_pairs(counts, groups), "pair").union(ranked(typical_terms(counts, groups), "term").where(F.col("rank") <= TOP))
