"""Column expressions used across the load; all are native Spark expressions."""

from scriptorium.functions.dates import (
    batch_labels,
    day_of_week,
    iso_date,
    parse_ymd,
    staging_table_name,
)
from scriptorium.functions.text import (
    first_field,
    join_text,
    matches_keyword,
    slug,
    tokens,
    trim_spaces,
    usable_name,
)

__all__ = [
    "batch_labels",
    "day_of_week",
    "first_field",
    "iso_date",
    "join_text",
    "matches_keyword",
    "parse_ymd",
    "slug",
    "staging_table_name",
    "tokens",
    "trim_spaces",
    "usable_name",
]
