"""Reports over works and the warehouse: authors of stored articles, publications per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.sqltext import FLATTENED_AUTHORS_CTE
from scriptorium.functions.text import trim_spaces
from scriptorium.operators.authors import explode_authors, flatten_authors, require_values, staged_authors
from scriptorium.plans.extract import EXTRACTED_WORKS_SQL
from scriptorium.schemas import AUTHOR_KEY


def article_author_links(articles: DataFrame, works: DataFrame, author: DataFrame) -> DataFrame:
    """One row per stored article and distinct author of the works with its DOI (letter case ignored).

    ``position`` is the author's smallest place in any of those works, ``author_id``
    the smallest key the dimension holds for the author, or NULL.
    """
    flat = require_values(flatten_authors(explode_authors(works)))
    listed = flat.groupBy(F.lower("doi").alias("_doi"), *AUTHOR_KEY).agg(F.min("author_pos").cast("long").alias("position"))
    known = author.groupBy(*AUTHOR_KEY).agg(F.min("author_id").alias("author_id"))
    # Keys are looked up before the join with the articles, which can repeat a DOI.
    same = [listed[k].eqNullSafe(known[k]) for k in AUTHOR_KEY]
    found = listed.join(known, same, "left").select("_doi", *[listed[k] for k in AUTHOR_KEY], "author_id", "position")
    stored = articles.select("article_id", F.lower("doi").alias("_doi"))
    return stored.join(found, "_doi").select("article_id", *AUTHOR_KEY, "author_id", "position")


def publication_report(extracted: DataFrame) -> DataFrame:
    """Distinct articles and authors of extracted works per subject, publisher and month, with totals.

    ``level`` names what a row covers: 'all', 'subject', 'publisher' (of a subject) or
    'month' (of a subject and publisher). Totals count an article or author once.
    """
    by = ["subject", "publisher", "month"]
    works = extracted.select("subject", trim_spaces("publisher").alias("publisher"), F.trunc("ds", "month").alias("month"), "doi", "author")
    articles = works.select(*by, F.lit("article").alias("kind"), F.array(F.lower("doi")).alias("item")).distinct()
    authors = staged_authors(works, by=by).select(*by, F.lit("author").alias("kind"), F.array(*AUTHOR_KEY).alias("item"))
    levels = [by[:n] for n in range(len(by) + 1)]
    counts = (
        articles.union(authors)
        .groupingSets([["kind", *level] for level in levels], "kind", *by)
        .agg(F.grouping_id().alias("_level"), F.count_distinct("item").alias("n"))
    )
    # The kind is always grouped, so the bits of the other three tell the level.
    level = F.when(F.col("_level") == 7, "all").when(F.col("_level") == 3, "subject").when(F.col("_level") == 1, "publisher").otherwise("month")
    per_kind = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(name) for kind, name in (("article", "n_articles"), ("author", "n_authors"))]
    return counts.groupBy(level.alias("level"), *by).agg(*per_kind)


# Check SQL (DuckDB).

ARTICLE_AUTHORS_SQL = f"""WITH {FLATTENED_AUTHORS_CTE},
listed AS (
  SELECT lower(doi) AS doi, given_name, family_name, orc_id, min(author_pos)::BIGINT AS position
  FROM flat WHERE given_name IS NOT NULL AND family_name IS NOT NULL GROUP BY ALL),
known AS (SELECT given_name, family_name, orc_id, min(author_id) AS author_id FROM author GROUP BY ALL)
SELECT article_id, l.given_name, l.family_name, l.orc_id, author_id, position
FROM articles a JOIN listed l ON lower(a.doi) = l.doi
LEFT JOIN known k ON k.given_name = l.given_name AND k.family_name = l.family_name AND k.orc_id IS NOT DISTINCT FROM l.orc_id"""

PUBLICATION_COUNTS_SQL = f"""WITH picked AS (
  SELECT subject, trim(publisher, ' ') AS publisher, date_trunc('month', ds)::DATE AS month, lower(doi) AS doi, author
  FROM ({EXTRACTED_WORKS_SQL})),
people AS (SELECT subject, publisher, month, unnest(author) AS a FROM picked),
items AS (
  SELECT subject, publisher, month, doi, NULL AS who FROM picked
  UNION ALL
  SELECT subject, publisher, month, NULL, [trim(a.given, ' '), trim(a.family, ' '), trim(a.orcid, ' ')]
  FROM people WHERE a.given IS NOT NULL AND a.family IS NOT NULL)
SELECT CASE grouping(subject, publisher, month) WHEN 7 THEN 'all' WHEN 3 THEN 'subject' WHEN 1 THEN 'publisher' ELSE 'month' END AS level,
       subject, publisher, month, count(DISTINCT doi) AS n_articles, count(DISTINCT who) AS n_authors
FROM items GROUP BY ROLLUP (subject, publisher, month)"""
