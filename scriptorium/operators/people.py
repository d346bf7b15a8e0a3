"""People behind author entries, and where they worked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.operators.authors import staged_authors
from scriptorium.operators.graph import linked_groups
from scriptorium.operators.keys import assign_keys
from scriptorium.schemas import AUTHOR_KEY


def _value(c: Column) -> Column:
    """Text in lower case for comparing; '' is no value."""
    return F.when(c != "", F.lower(c))


def author_identities(works: DataFrame) -> DataFrame:
    """The person behind each staged author of each work, with the person's works and ORCIDs.

    Entries with one ORCID are one person. An entry without ORCID is also linked to
    entries of the same name that share its organization, or whose work cites its work or
    is cited by it. Links are followed through. ``n_orcids`` above 1 marks a doubtful person.
    """
    entries = staged_authors(works.where("doi IS NOT NULL").withColumn("doi", F.lower("doi")), by=("doi",))
    compared = {"given": "given_name", "family": "family_name", "org": "organization"}
    entries = entries.select("doi", *AUTHOR_KEY, *[_value(F.col(c)).alias(k) for k, c in compared.items()], _value(F.substring_index("orc_id", "/", -1)).alias("orcid"))
    entries = assign_keys(entries, "entry")
    named = entries.where("given IS NOT NULL AND family IS NOT NULL")
    # All entries of a group are linked to one of them: any for an ORCID, one without ORCID for a name and organization.
    same_orcid = _to_first(entries, ["orcid"], F.col("entry"))
    same_place = _to_first(named, ["given", "family", "org"], F.when(F.col("orcid").isNull(), F.col("entry")))
    side = lambda doi, entry, orcid: named.select(F.col("doi").alias(doi), "given", "family", F.col("entry").alias(entry), F.col("orcid").alias(orcid))
    citing = _citing_namesakes(works, named).join(side("cited", "b", "b_orcid"), "cited").join(side("doi", "a", "a_orcid"), ["doi", "given", "family"])
    citing = citing.where("a_orcid IS NULL OR b_orcid IS NULL").select("a", "b")
    groups = linked_groups(same_orcid.union(same_place).union(citing)).select(F.col("id").alias("entry"), F.col("group").alias("person_id"))
    found = entries.join(groups, "entry", "left").withColumn("person_id", F.coalesce("person_id", "entry"))
    people = found.groupBy("person_id").agg(F.countDistinct("doi").alias("n_works"))
    orcids = found.groupBy("person_id").agg(F.countDistinct("orcid").alias("n_orcids"))
    return found.join(people, "person_id").join(orcids, "person_id").select("doi", *AUTHOR_KEY, "person_id", "n_works", "n_orcids")


def _citing_namesakes(works: DataFrame, named: DataFrame) -> DataFrame:
    """Distinct (doi, cited): citations between works that seem to share an author's name.

    Each citation carries a 15-bit hash of each name instead of all author entries. None
    with a common name is missing; a few without one remain.
    """
    short = F.pmod(F.xxhash64("given", "family"), F.lit(32768)).cast("smallint")
    held = named.groupBy("doi").agg(F.min("entry").alias("work"), F.collect_set(short).alias("names"))
    lists = works.where("doi IS NOT NULL").select(F.lower("doi").alias("doi"), F.array_distinct(F.transform("reference", lambda r: F.lower(r["doi"]))).alias("cited"))
    cited = lists.join(held, "doi").select("work", "names", F.explode("cited").alias("cited")).where("cited IS NOT NULL")
    other = held.select(F.col("doi").alias("cited"), F.col("names").alias("other"))
    likely = cited.join(other, "cited").where(F.arrays_overlap("names", "other")).select("work", "cited").distinct()
    return likely.join(held.select("work", "doi"), "work").select("doi", "cited")


def _to_first(entries: DataFrame, keys: list[str], hub: Column) -> DataFrame:
    """Links (a, b) from the entries with equal ``keys`` to the smallest ``hub`` among them, if there is one."""
    hubs = entries.na.drop(subset=keys).groupBy(*keys).agg(F.min(hub).alias("b")).where("b IS NOT NULL")
    return entries.join(hubs, keys).select(F.col("entry").alias("a"), "b")


def affiliation_history(staging: DataFrame) -> DataFrame:
    """The unbroken stays of each author with an ORCID at one organization, from the staged runs.

    A stay lasts until the author is first staged with another organization; its
    ``valid_to`` is NULL while there is none. Rows without ORCID or organization say
    nothing about a move and are left out. Of several organizations in one run the
    smallest counts.
    """
    known = staging.where("orc_id != '' AND organization != ''")
    runs = known.groupBy(*AUTHOR_KEY, "run_ts").agg(F.min("organization").alias("organization"))
    author = Window.partitionBy(*AUTHOR_KEY).orderBy("run_ts")
    moved = ~F.col("organization").eqNullSafe(F.lag("organization").over(author))
    stays = runs.withColumn("moved", moved.cast("int")).withColumn("stay", F.sum("moved").over(author))
    stays = stays.groupBy(*AUTHOR_KEY, "stay").agg(F.first("organization").alias("organization"), F.min("run_ts").alias("valid_from"), F.count("*").alias("n_runs"))
    until = F.lead("valid_from").over(Window.partitionBy(*AUTHOR_KEY).orderBy("valid_from"))
    return stays.select(*AUTHOR_KEY, "organization", "valid_from", until.alias("valid_to"), "n_runs")


# Check SQL (DuckDB): stays of staged authors.

AFFILIATION_STAYS_SQL = """WITH runs AS (
  SELECT given_name, family_name, orc_id, run_ts, min(organization) AS organization
  FROM author_staging WHERE orc_id <> '' AND organization <> '' GROUP BY ALL
), marked AS (
  SELECT *, organization IS DISTINCT FROM lag(organization) OVER w AS moved FROM runs
  WINDOW w AS (PARTITION BY given_name, family_name, orc_id ORDER BY run_ts)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE moved) OVER (PARTITION BY given_name, family_name, orc_id ORDER BY run_ts) AS stay FROM marked
), stays AS (
  SELECT given_name, family_name, orc_id, organization, min(run_ts) AS valid_from, count(*)::BIGINT AS n_runs
  FROM numbered GROUP BY given_name, family_name, orc_id, stay, organization
)
SELECT given_name, family_name, orc_id, organization, valid_from,
       lead(valid_from) OVER (PARTITION BY given_name, family_name, orc_id ORDER BY valid_from) AS valid_to, n_runs
FROM stays"""
