"""Join helpers: key matching with or without NULL-safe equality, and a
broadcast that is only taken behind a measured size bound."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
"""Largest measured key payload that may be broadcast to every executor."""


def key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    """Equality on ``keys``; with ``null_safe`` a NULL equals a NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def payload_bytes(df: DataFrame) -> int:
    """Upper bound of the bytes ``df`` holds: its UTF-8 text plus 16 bytes per value.

    One aggregate job; every column is measured after casting to text.
    """
    if not df.columns:
        return 0
    size = sum(
        (F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + F.lit(16)) for c in df.columns
    )
    total = df.agg(F.sum(size.cast("long")).alias("b")).first()["b"]
    return int(total or 0)


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> tuple[DataFrame, bool]:
    """``broadcast(df)`` when its measured size is within ``limit``, else ``df`` unchanged."""
    if payload_bytes(df) <= limit:
        return F.broadcast(df), True
    return df, False


def anti_join(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
    limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Rows of ``incoming`` whose ``keys`` match no row of ``existing``.

    Repeated incoming rows all survive. When the incoming keys fit under
    ``limit``, the large existing table is first reduced by a semi join
    against the broadcast incoming keys (a map-only scan, no shuffle of the
    existing table); the remaining anti join then runs against that small
    match set. Otherwise both sides are shuffled on the keys.
    """
    keys = list(keys)
    incoming_keys = incoming.select(*keys)
    # Measured with repeats: still an upper bound, and it needs no shuffle.
    if payload_bytes(incoming_keys) <= limit:
        ex = existing.select(*keys).alias("ex")
        sm = F.broadcast(incoming_keys.dropDuplicates()).alias("sm")
        cond = key_condition(ex, sm, keys, null_safe)
        # Each match equals one distinct incoming key, so the measured bound holds for it too.
        right = F.broadcast(ex.join(sm, cond, "left_semi").dropDuplicates())
    else:
        right = existing.select(*keys).dropDuplicates()
    inc = incoming.alias("inc")
    r = right.alias("r")
    return inc.join(r, key_condition(inc, r, keys, null_safe), "left_anti")
