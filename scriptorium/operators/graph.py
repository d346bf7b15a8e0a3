"""Groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.session import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, group) for every end of ``links`` (a, b): the smallest id that links lead to.

    Each round links every id's larger neighbours to its smallest one, and then its
    smaller neighbours too. Both keep the groups, and the links end up as one star for
    each group. A hot id only ever needs its smallest neighbour, which is aggregated
    before the shuffle. Two rounds with equal links are told by their number and hashes.
    """
    stars = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    known = _digest(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        new = materialize(smaller.distinct())
        before, known = known, _digest(new)
        if known == before:
            return new.select(F.col("a").alias("id"), F.col("b").alias("group")).union(new.select("b", "b").distinct())
        stars = new


def _digest(links: DataFrame) -> tuple:
    """Number of ``links`` and 128 bits of their hashes, whatever their order."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a", F.lit(1)))).first())
