"""Authors of works: explode, flatten, required names and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.sqltext import EXPLODED_AUTHORS_CTE, FLATTENED_AUTHORS_CTE
from scriptorium.functions.text import first_field, trim_spaces
from scriptorium.schemas import AUTHOR_COLUMNS, AUTHOR_KEY


def explode_authors(works: DataFrame, keep: Sequence[str] = ("doi",)) -> DataFrame:
    """One row per element of each work's ``author`` array, with its 1-based position.

    NULL and empty arrays emit no row (``posexplode``, not the outer variant); a
    NULL element emits a row whose fields are all NULL.
    """
    exploded = works.select(*keep, F.posexplode("author").alias("pos", "a"))
    return exploded.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("author_pos"),
        F.col("a.orcid").alias("orcid"),
        F.col("a.affiliation").alias("affiliation"),
        F.col("a.family").alias("family"),
        F.col("a.given").alias("given"),
    )


def flatten_authors(authors: DataFrame, keep: Sequence[str] = ("doi", "author_pos")) -> DataFrame:
    """Turn exploded authors into trimmed ``given_name, family_name, organization, orc_id``.

    The organization is the first affiliation's name. Trimming precedes the
    required-name check, so a name of spaces becomes ''.
    """
    return authors.select(
        *keep,
        trim_spaces("given").alias("given_name"),
        trim_spaces("family").alias("family_name"),
        trim_spaces(first_field("affiliation", "name")).alias("organization"),
        trim_spaces("orcid").alias("orc_id"),
    )


def require_values(df: DataFrame, cols: Sequence[str] = ("given_name", "family_name")) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``; empty strings stay."""
    return df.na.drop(how="any", subset=list(cols))


def dedupe_authors(
    authors: DataFrame,
    keys: Sequence[str] = AUTHOR_KEY,
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per author key (NULLs equal) and ``by`` group, keeping the smallest organization.

    A hash aggregate with a map-side partial ``min``, so a hot key is reduced in
    every input partition before the shuffle.
    """
    return authors.groupBy(*by, *keys).agg(F.min("organization").alias("organization")).select(
        *by, *AUTHOR_COLUMNS
    )


def staged_authors(works: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clean, distinct authors of a set of works: explode, flatten, require names, dedupe.

    ``by`` names batch columns (such as subject and ds) to stage many batches in one pass.
    """
    flat = flatten_authors(explode_authors(works, keep=tuple(by)), keep=tuple(by))
    return dedupe_authors(require_values(flat), by=by)


def missing_names(flat: DataFrame) -> DataFrame:
    """Flattened authors whose given or family name is NULL, naming the NULL columns."""
    missing = F.concat_ws(
        ",",
        F.when(F.col("given_name").isNull(), F.lit("given_name")),
        F.when(F.col("family_name").isNull(), F.lit("family_name")),
    )
    return flat.where(F.col("given_name").isNull() | F.col("family_name").isNull()).select(
        "doi", "author_pos", "given_name", "family_name", missing.alias("missing")
    )


# Check SQL (DuckDB) for the author steps.

EXPLODED_AUTHORS_SQL = f"""WITH {EXPLODED_AUTHORS_CTE}
SELECT doi, author_pos, a.orcid AS orcid, a.affiliation AS affiliation, a.family AS family, a.given AS given
FROM exploded"""

FLATTENED_AUTHORS_SQL = f"WITH {FLATTENED_AUTHORS_CTE} SELECT * FROM flat"

FIRST_AFFILIATIONS_SQL = f"""WITH {EXPLODED_AUTHORS_CTE}
SELECT doi, author_pos, a.affiliation[1].name AS first_affiliation FROM exploded"""

NAMED_AUTHORS_SQL = f"""WITH {FLATTENED_AUTHORS_CTE}
SELECT * FROM flat WHERE given_name IS NOT NULL AND family_name IS NOT NULL"""

MISSING_NAMES_SQL = f"""WITH {FLATTENED_AUTHORS_CTE}
SELECT doi, author_pos, given_name, family_name,
       concat_ws(',', CASE WHEN given_name IS NULL THEN 'given_name' END,
                      CASE WHEN family_name IS NULL THEN 'family_name' END) AS missing
FROM flat WHERE given_name IS NULL OR family_name IS NULL"""

DISTINCT_AUTHORS_SQL = f"""WITH {FLATTENED_AUTHORS_CTE}
SELECT given_name, family_name, min(organization) AS organization, orc_id
FROM flat WHERE given_name IS NOT NULL AND family_name IS NOT NULL
GROUP BY given_name, family_name, orc_id"""
