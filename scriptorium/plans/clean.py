"""Repair a warehouse that only ever appended.

Exact-match loads add a publisher or journal again for every spelling and an article
again for every correction. This merges the spellings, repoints the articles and keeps
one row for each DOI with the newest known value of every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.operators.audits import compact_authors
from scriptorium.operators.joins import maybe_broadcast

SPACES = r"[ \t\r\n\u00A0]+"
"""White space that does not tell names apart; Unicode forms do."""


def plain_name(name: Column | str) -> Column:
    """A name in lower case, with each run of white space as one space and none outside."""
    return F.lower(F.trim(F.regexp_replace(name, SPACES, " "), F.lit(" ")))


def merged_keys(dimension: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """(id_col, kept): for each key, the smallest key whose name is the same but for case and spacing."""
    kept = dimension.groupBy(plain_name(name_col).alias("_name")).agg(F.min(id_col).alias("kept"))
    return dimension.withColumn("_name", plain_name(name_col)).join(kept, "_name").select(id_col, "kept")


def repoint(articles: DataFrame, keys: DataFrame, id_col: str) -> DataFrame:
    """Articles whose ``id_col`` names the kept row; NULL where the dimension has no such row."""
    small, _ = maybe_broadcast(keys)
    return articles.join(small, id_col, "left").drop(id_col).withColumnRenamed("kept", id_col)


def current_articles(articles: DataFrame) -> DataFrame:
    """One row for each DOI, ignoring case: the smallest key, and every other column's newest value.

    Newest is the latest deposit, then the latest indexing, then the largest key; unknown
    dates are the oldest. NULL is no value, nor is an empty title. ``n_merged`` counts the
    rows behind each one. Rows without DOI stay as they are.
    """
    age = F.struct("date_deposited", "date_indexed", "article_id")
    newest = lambda c: F.max_by(c, F.when(F.col(c).isNotNull() & ((F.col(c) != "") if c == "title" else F.lit(True)), age))
    others = [c for c in articles.columns if c != "article_id"]
    alone = F.when(F.col("doi").isNull(), F.col("article_id"))
    merged = articles.groupBy(F.lower("doi").alias("_doi"), alone.alias("_alone")).agg(
        F.min("article_id").alias("article_id"), *[newest(c).alias(c) for c in others], F.count("*").alias("n_merged")
    )
    return merged.withColumn("title", F.coalesce("title", F.lit(""))).select(*articles.columns, "n_merged")


def clean_warehouse(articles: DataFrame, publisher: DataFrame, journal: DataFrame, author: DataFrame, root: str) -> DataFrame:
    """Write the cleaned tables as ``articles``, ``publisher``, ``journal`` and ``author`` under ``root``.

    The given tables stay unchanged. Returns the cleaned articles; cleaning them again
    changes nothing but ``n_merged``.
    """
    spark = articles.sparkSession
    columns = articles.columns
    for name, dimension in (("publisher", publisher), ("journal", journal)):
        keys = merged_keys(dimension, f"{name}_id", f"{name}_name")
        dimension.join(keys.where(F.col(f"{name}_id") == F.col("kept")).select(f"{name}_id"), f"{name}_id", "left_semi").write.parquet(f"{root}/{name}")
        articles = repoint(articles, keys, f"{name}_id")
    current_articles(articles.select(*columns)).write.parquet(f"{root}/articles")
    compact_authors(author).write.parquet(f"{root}/author")
    return spark.read.parquet(f"{root}/articles")


# Check SQL (DuckDB): the cleaned articles.

_NAME = "lower(trim(regexp_replace({}, '[ \\t\\r\\n\\x{{00A0}}]+', ' ', 'g'), ' '))"
_AGE = """struct_pack(d := coalesce(date_deposited, DATE '0001-01-01'), i := coalesce(date_indexed, DATE '0001-01-01'), a := article_id)"""

CLEANED_ARTICLES_SQL = f"""WITH p AS (SELECT publisher_id, min(publisher_id) OVER (PARTITION BY {_NAME.format('publisher_name')}) AS kept FROM publisher),
j AS (SELECT journal_id, min(journal_id) OVER (PARTITION BY {_NAME.format('journal_name')}) AS kept FROM journal),
a AS (
  SELECT articles.* REPLACE (p.kept AS publisher_id, j.kept AS journal_id)
  FROM articles LEFT JOIN p USING (publisher_id) LEFT JOIN j USING (journal_id)
)
SELECT min(article_id) AS article_id, coalesce(arg_max(title, {_AGE}) FILTER (WHERE title <> ''), '') AS title,
       arg_max(doi, {_AGE}) AS doi,
       {", ".join(f"arg_max({c}, {_AGE}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in ("uri", "publisher_id", "journal_id", "print_issn", "electronic_issn", "date_created", "date_deposited", "date_indexed"))},
       count(*)::BIGINT AS n_merged
FROM a GROUP BY lower(doi)"""
