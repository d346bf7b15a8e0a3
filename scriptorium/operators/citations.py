"""Citations between works, and the ranks that follow from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.operators.keys import assign_keys
from scriptorium.session import materialize

DAMPING = 0.85

ERROR = 2e-4
"""Largest relative error of a rank."""


def citations(works: DataFrame) -> DataFrame:
    """Distinct (doi, cited) in lower case, from the reference lists of all rows of a work."""
    cited = works.where("doi IS NOT NULL").select(F.lower("doi").alias("doi"), F.explode("reference").alias("r"))
    return cited.select("doi", F.lower("r.doi").alias("cited")).where("cited IS NOT NULL").distinct()


def citation_rank(works: DataFrame, error: float = ERROR) -> DataFrame:
    """(doi, n_cited_by, rank) of every work: a random reader's share of visits.

    The reader follows a citation with probability 0.85 and else, or where a work cites
    none, starts anew at any work. Restarts are spread evenly, so ranks are in proportion
    to the sum of what arrives from one start at each work after 0, 1, 2, ... steps.
    Steps are added until the rest is too small. If no work receives more than c times
    what it received a step before, that holds for all later steps too, and the rest is
    at most c / (1 - c) of the last step. The total that is still under way gives a
    second bound, which also holds for c >= 1.
    """
    spark = works.sparkSession
    nodes = assign_keys(works.where("doi IS NOT NULL").select(F.lower("doi").alias("doi")).distinct(), "id")
    end = lambda name, id_: nodes.select(F.col("doi").alias(name), F.col("id").alias(id_))
    links = citations(works).where("doi != cited").join(end("doi", "a"), "doi").join(end("cited", "b"), "cited").select("a", "b")
    links = materialize(links)
    if nodes.isEmpty():
        return spark.createDataFrame([], "doi string, n_cited_by bigint, rank double")
    # What a work passes on with each citation. The links stay where they are; only visits move in each step.
    passed = links.join(links.groupBy("a").agg((F.lit(DAMPING) / F.count("*")).alias("weight")), "a")
    passed = passed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "a").sortWithinPartitions("a").persist()
    passed.count()  # only then do the steps know where the links are
    state = nodes.select("id", F.lit(1.0).alias("total"), F.lit(1.0).alias("last"))
    while True:
        came = passed.join(state.select(F.col("id").alias("a"), "last"), "a").where("last > 0")
        came = came.groupBy(F.col("b").alias("id")).agg(F.sum(F.col("last") * F.col("weight")).alias("now"))
        step = state.join(came, "id", "left").na.fill(0.0, ["now"])
        growth = F.when(F.col("last") > 0, F.col("now") / F.col("last")).when(F.col("now") > 0, F.lit(float("inf"))).otherwise(0.0)
        state = materialize(step.select("id", (F.col("total") + F.col("now")).alias("total"), F.col("now").alias("last"), growth.alias("growth")))
        seen = state.agg(F.max("growth").alias("c"), F.max(F.col("last") / F.col("total")).alias("share"), F.sum("last").alias("under_way"), F.sum("total").alias("all")).first()
        rest = seen.under_way * DAMPING / (1 - DAMPING)
        if seen.c < 1:
            rest = min(rest, seen.share * seen.c / (1 - seen.c))
        if rest <= error / 2:  # the sum of all totals is off by as much
            break
    passed.unpersist()
    cited_by = links.groupBy(F.col("b").alias("id")).agg(F.count("*").alias("n_cited_by"))
    ranked = nodes.join(state, "id").join(cited_by, "id", "left").na.fill(0, ["n_cited_by"])
    return ranked.select("doi", "n_cited_by", (F.col("total") / F.lit(seen["all"])).alias("rank"))
