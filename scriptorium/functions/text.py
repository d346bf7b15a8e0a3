"""Text expressions: trimming, joining, slugs and keyword tokens."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_WORD = r"[^\p{L}\p{N}]+"
"""Token separator: any run of characters that is neither a letter nor a digit."""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c), F.lit(" "))


def first_field(array_col: Column | str, field: str) -> Column:
    """``field`` of the first array element, NULL for a NULL or empty array.

    ``get`` is used instead of ``[0]``, which raises on an empty array in ANSI mode.
    """
    return F.get(_col(array_col), 0).getField(field)


def join_text(array_col: Column | str, sep: str = ",") -> Column:
    """Join the non-NULL elements with ``sep``; a NULL or empty array gives ''."""
    return F.concat_ws(sep, _col(array_col))


def slug(c: Column | str) -> Column:
    """Lower-case and replace each space with '_' (folder and table names)."""
    return F.translate(F.lower(_col(c)), " ", "_")


def slug_text(name: str) -> str:
    """Python twin of :func:`slug` for parameters known on the driver."""
    return name.lower().replace(" ", "_")


def tokens(c: Column | str) -> Column:
    """Lower-cased tokens split at every non-letter, non-digit character, empties dropped."""
    parts = F.split(F.lower(_col(c)), NON_WORD)
    return F.filter(parts, lambda t: t != F.lit(""))


def keyword_tokens(keyword: str) -> list[str]:
    """Tokens of a keyword given on the driver, by the same rule as :func:`tokens`."""
    return [t for t in re.split(r"[\W_]+", keyword.lower()) if t]


def matches_keyword(titles: Column | str, keyword: str, match: str = "any") -> Column:
    """True when some element of ``titles`` has any (or every) token of ``keyword``.

    Matching is on whole tokens and ignores case, so 'Bio-Economics' matches
    economics while 'Econometrics' does not. A NULL or empty array never matches.
    """
    if match not in ("any", "all"):
        raise ValueError(f"match must be 'any' or 'all', not {match!r}")
    wanted = F.array(*[F.lit(t) for t in keyword_tokens(keyword)])

    def hit(title: Column) -> Column:
        if match == "any":
            return F.arrays_overlap(tokens(title), wanted)
        return F.size(F.array_except(wanted, tokens(title))) == 0

    return F.coalesce(
        F.exists(_col(titles), lambda title: F.coalesce(hit(title), F.lit(False))),
        F.lit(False),
    )


def usable_name(c: Column | str) -> Column:
    """Name trimmed of outer spaces, or NULL when it is NULL or ''."""
    t = trim_spaces(c)
    return F.when(t != F.lit(""), t)
