"""Declared schemas of raw work records and of the warehouse tables.

Raw records are read with a declared schema instead of inference: an empty
batch, or one where no author has an ORCID, would otherwise lose columns and
fail analysis further down the load.
"""

from __future__ import annotations

from pyspark.sql import types as T

SUBJECTS = ("Economics", "Information Technology", "Philosophy")
"""Subjects of the daily load, in the order their batches are applied."""

FIRST_DAY = "2021-11-17"
LAST_DAY = "2022-02-08"
"""Default logical-day range of the daily load (inclusive)."""

DATE_STRUCT = T.StructType(
    [
        T.StructField("date_parts", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("date_time", T.StringType()),
    ]
)

AFFILIATION = T.StructType([T.StructField("name", T.StringType())])

AUTHOR = T.StructType(
    [
        T.StructField("orcid", T.StringType()),
        T.StructField("affiliation", T.ArrayType(AFFILIATION)),
        T.StructField("family", T.StringType()),
        T.StructField("given", T.StringType()),
    ]
)

WORK = T.StructType(
    [
        T.StructField("doi", T.StringType()),
        T.StructField("issn", T.ArrayType(T.StringType())),
        T.StructField(
            "issn_type",
            T.ArrayType(
                T.StructType(
                    [T.StructField("type", T.StringType()), T.StructField("value", T.StringType())]
                )
            ),
        ),
        T.StructField("url", T.StringType()),
        T.StructField("author", T.ArrayType(AUTHOR)),
        T.StructField("container_title", T.ArrayType(T.StringType())),
        T.StructField("created", DATE_STRUCT),
        T.StructField("deposited", DATE_STRUCT),
        T.StructField("indexed", DATE_STRUCT),
        T.StructField("publisher", T.StringType()),
        T.StructField("reference", T.ArrayType(T.StructType([T.StructField("doi", T.StringType())]))),
        T.StructField("title", T.ArrayType(T.StringType())),
        T.StructField("type", T.StringType()),
    ]
)
"""The 13 selected fields of a work record, in lower snake case."""

WORK_FIELDS = tuple(f.name for f in WORK.fields)

SOURCE_NAMES = {
    "DOI": "doi",
    "ISSN": "issn",
    "issn-type": "issn_type",
    "URL": "url",
    "container-title": "container_title",
    "date-parts": "date_parts",
    "date-time": "date_time",
    "ORCID": "orcid",
}
"""Field names as the source writes them, at any depth, and the declared names they stand for."""

AUTHOR_KEY = ("given_name", "family_name", "orc_id")
AUTHOR_COLUMNS = ("given_name", "family_name", "organization", "orc_id")

ARTICLE_KEY = ("title", "doi", "uri")
CANDIDATE_COLUMNS = ("doi", "uri", "date_created", "date_deposited", "date_indexed", "title")

WAREHOUSE = {
    "publisher": T.StructType(
        [
            T.StructField("publisher_id", T.LongType()),
            T.StructField("publisher_name", T.StringType()),
        ]
    ),
    "journal": T.StructType(
        [
            T.StructField("journal_id", T.LongType()),
            T.StructField("journal_name", T.StringType()),
        ]
    ),
    "author": T.StructType(
        [
            T.StructField("author_id", T.LongType()),
            T.StructField("given_name", T.StringType()),
            T.StructField("family_name", T.StringType()),
            T.StructField("organization", T.StringType()),
            T.StructField("orc_id", T.StringType()),
        ]
    ),
    "articles": T.StructType(
        [
            T.StructField("article_id", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("doi", T.StringType()),
            T.StructField("uri", T.StringType()),
            T.StructField("publisher_id", T.LongType()),
            T.StructField("journal_id", T.LongType()),
            T.StructField("print_issn", T.StringType()),
            T.StructField("electronic_issn", T.StringType()),
            T.StructField("date_created", T.DateType()),
            T.StructField("date_deposited", T.DateType()),
            T.StructField("date_indexed", T.DateType()),
        ]
    ),
}
"""Warehouse tables in creation order, with keys widened to 64 bits."""

KEY_COLUMN = {
    "publisher": "publisher_id",
    "journal": "journal_id",
    "author": "author_id",
    "articles": "article_id",
}

REQUIRED = {
    "publisher": ("publisher_id", "publisher_name"),
    "journal": ("journal_id", "journal_name"),
    "author": ("author_id", "given_name", "family_name"),
    "articles": ("article_id", "title", "doi"),
}
"""Columns each warehouse table declares NOT NULL."""

LOAD_OUTPUT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("given_name", T.StringType()),
        T.StructField("family_name", T.StringType()),
        T.StructField("organization", T.StringType()),
        T.StructField("orc_id", T.StringType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("doi", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("date_created", T.DateType()),
        T.StructField("date_deposited", T.DateType()),
        T.StructField("date_indexed", T.DateType()),
        T.StructField("article_id", T.LongType()),
    ]
)
"""One row per row a load added, to either the author or the articles table."""
