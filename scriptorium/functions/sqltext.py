"""DuckDB spellings of the column rules, for writing check SQL beside each job.

Each returns SQL text computing the same value as the Spark expression of the
same name, over the same tables registered as views.
"""

from __future__ import annotations

from scriptorium.functions.text import keyword_tokens, slug_text
from scriptorium.schemas import SUBJECTS, WORK_FIELDS

WORK_SELECT = ", ".join(WORK_FIELDS)


def iso_date_sql(text: str) -> str:
    """Date of exact ``yyyy-MM-ddTHH:mm:ssZ`` text, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z') "
        f"THEN CAST(try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ') AS DATE) END"
    )


def trim_sql(text: str) -> str:
    return f"trim({text}, ' ')"


def tokens_sql(text: str) -> str:
    return f"list_filter(regexp_split_to_array(lower({text}), '[^\\p{{L}}\\p{{N}}]+'), lambda t: t <> '')"


def matches_sql(titles: str, keyword: str, match: str = "any") -> str:
    """True when some title has any (or all) tokens of ``keyword``."""
    wanted = "[" + ", ".join(f"'{t}'" for t in keyword_tokens(keyword)) + "]"
    if match == "any":
        hit = f"len(list_intersect({tokens_sql('x')}, {wanted})) > 0"
    else:
        hit = f"len(list_filter({wanted}, lambda k: list_contains({tokens_sql('x')}, k))) = len({wanted})"
    return f"coalesce(len(list_filter({titles}, lambda x: coalesce({hit}, false))) > 0, false)"


def subjects_sql(titles: str = "container_title") -> str:
    """List of the slugs of the subjects a journal title list matches."""
    items = ", ".join(f"CASE WHEN {matches_sql(titles, s)} THEN '{slug_text(s)}' END" for s in SUBJECTS)
    return f"list_filter([{items}], lambda s: s IS NOT NULL)"


EXPLODED_AUTHORS_CTE = """exploded AS (
  SELECT doi, unnest(range(1, len(author) + 1))::INTEGER AS author_pos, unnest(author) AS a FROM works
)"""

FLATTENED_AUTHORS_CTE = (
    EXPLODED_AUTHORS_CTE
    + f""",
flat AS (
  SELECT doi, author_pos,
         {trim_sql('a.given')} AS given_name,
         {trim_sql('a.family')} AS family_name,
         {trim_sql('a.affiliation[1].name')} AS organization,
         {trim_sql('a.orcid')} AS orc_id
  FROM exploded
)"""
)

CANDIDATES_CTE = f"""candidates AS (
  SELECT doi, url AS uri,
         {iso_date_sql('created.date_time')} AS date_created,
         {iso_date_sql('deposited.date_time')} AS date_deposited,
         {iso_date_sql('indexed.date_time')} AS date_indexed,
         coalesce(array_to_string(title, ','), '') AS title
  FROM works
)"""
